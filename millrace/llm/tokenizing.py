"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.batches import iter_text_slices
from millrace.llm.words import split_words

_BYTES_PER_CALL = 2**12
_LETTER_BEFORE_PUNCTUATION_PATTERN = "([A-Za-z])([.,;:!?#$%&*])"
_LATIN_END = 0x250
_PROBE_TEXT = "One two,\tthree.\n\n4  it's unbelievable!! Éa; b: c? d# e$ f% g& h*"


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition``, shipped to executors, and its end-of-text token id.

    Set ``by_words`` if the tokenizer splits on and discards whitespace, and also splits between a
    letter and a punctuation mark. A text's ids are then the concatenated ids of its words, so each
    distinct word in a batch is encoded only once.
    """

    definition: str
    end_id: int
    by_words: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_words: bool = False) -> "Encoding":
        """Load the tokenizer definition from a local file on the driver."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id, by_words)

    def id_type(self) -> np.dtype:
        """Return little-endian uint16 if every token id fits, otherwise uint32."""
        config = json.loads(self.definition)
        added_ids = [token["id"] for token in config["added_tokens"]]
        max_id = max(self.end_id, len(config["model"]["vocab"]) - 1, *added_ids)
        return np.dtype("<u2" if max_id < 2**16 else "<u4")


class Encoder:
    """A tokenizer loaded from an ``Encoding``."""

    def __init__(self, encoding: Encoding) -> None:
        # Spark allocates one core per task, so extra threads would only use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encoding = encoding
        self.tokenizer = Tokenizer.from_str(encoding.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Disable the word cache: it outlives the model and would leak memory in reused workers.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.id_type = encoding.id_type()
        self._lists = pa.list_(pa.from_numpy_dtype(self.id_type))
        if encoding.by_words:
            self._spellings = self._letter_spellings()
            (probe_ids,) = self.encode(pa.array([_PROBE_TEXT]))
            if probe_ids[:-1].tolist() != self._of_texts([_PROBE_TEXT])[0].as_py():
                raise ValueError(
                    "this tokenizer does not split at white space and punctuation"
                )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each full text, adding no special tokens except a final end id."""
        if self.encoding.by_words:
            chunks = self._by_words(texts)
        else:
            chunks = (
                self._of_texts(chunk.to_pylist())
                for chunk in iter_text_slices(texts, _BYTES_PER_CALL)
            )
        for chunk in chunks:
            ends = chunk.offsets.to_numpy()[1:]
            ids = np.insert(chunk.values.to_numpy(), ends, self.encoding.end_id)
            yield from np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1])

    def _by_words(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        slices = [split_words(chunk) for chunk in iter_text_slices(texts)]
        vocabularies = pa.chunked_array(
            [words.vocabulary for words in slices], texts.type
        )
        merged_vocab = vocabularies.combine_chunks().dictionary_encode()
        pieces = split_words(
            pc.replace_substring_regex(
                merged_vocab.dictionary, _LETTER_BEFORE_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        ids = _concat_lists(
            self._of_vocabulary(pieces.vocabulary).take(pieces.codes), pieces.counts
        )
        vocab_indices = merged_vocab.indices.to_numpy()
        for words in slices:
            yield _concat_lists(ids.take(vocab_indices[words.codes]), words.counts)
            vocab_indices = vocab_indices[len(words.vocabulary) :]

    def _of_vocabulary(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, using a fast path for words made only of Latin letters.

        The fast path bypasses the normalizer and pre-tokenizer, which account for most of the cost.
        """

        def encode_in_chunks(encode: Callable, mask: np.ndarray) -> list[pa.ListArray]:
            slices = iter_text_slices(words.filter(mask), _BYTES_PER_CALL)
            return [encode(chunk.to_pylist()) for chunk in slices]

        remainders = pc.utf8_ltrim(words, "".join(map(chr, self._spellings)))
        is_latin = np.asarray(pc.equal(remainders, ""))
        chunks = encode_in_chunks(self._of_words, ~is_latin) + encode_in_chunks(
            self._of_plain_words, is_latin
        )
        positions = (
            np.where(
                is_latin, (~is_latin).sum() + is_latin.cumsum(), (~is_latin).cumsum()
            )
            - 1
        )
        return pa.chunked_array(chunks, self._lists).combine_chunks().take(positions)

    def _of_plain_words(self, words: list[str]) -> pa.ListArray:
        tokenize = self.tokenizer.model.tokenize
        normalised = (word.translate(self._spellings) for word in words)
        return pa.array(
            [[token.id for token in tokenize(word)] for word in normalised], self._lists
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Map each Latin letter that does not split a word to its normalised, pre-tokenized form."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        translation_table = {}
        for letter in filter(
            str.isalpha, map(chr, range(_LATIN_END if pre_tokenizer else 0))
        ):
            word = (
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            pieces = pre_tokenizer.pre_tokenize_str(word)
            if len(pieces) == 1:
                translation_table[ord(letter)] = pieces[0][0][1:-1]
        return translation_table

    def _of_words(self, words: list[str]) -> pa.ListArray:
        tokens = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(tokens.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(tokens.ids, self._lists.value_type)
        )

    def _of_texts(self, texts: list[str]) -> pa.ListArray:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([tokens.ids for tokens in encoded], self._lists)


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    offsets = lists.offsets.take(np.append(0, np.cumsum(group_sizes)))
    return pa.ListArray.from_arrays(offsets, lists.values)
