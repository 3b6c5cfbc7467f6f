"""Run a corpus query from the command line: ``python -m millrace.llm run --help``."""

from millrace import cli
from millrace.llm import queries
from millrace.plans.listing import discover_plans

COMMANDS = {
    "run": {name: cli.Job(query) for name, query in discover_plans(queries).items()}
}

if __name__ == "__main__":
    cli.main(commands=COMMANDS)
