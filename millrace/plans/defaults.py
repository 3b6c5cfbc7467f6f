"""Default cities, meter and dates used by the plans."""

from datetime import date

USAGE_CITY = "Veltara Korvesh"
CHART_CITY = "Oskemund UV"
CHART_METER = "48207316"
CHART_DAY = date(2022, 11, 6)
FIRST_RAW_DAY = date(2022, 11, 16)
FIRST_TEST_DAY = date(2022, 11, 22)
RUN_DATE = date(2022, 12, 5)
