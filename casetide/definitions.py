"""Feed column mappings, schemas and defaults shared by all jobs."""

from datetime import date

# Maps each measure to its label in the feed's Type column, in published order.
MEASURE_LABELS = {
    "hospital_admissions": "Ziekenhuisopname",
    "cases": "Totaal",
    "deaths": "Overleden",
}
MEASURES = tuple(MEASURE_LABELS)

# Maps each report column to its header in the feed CSV.
FEED_HEADERS = {
    "report_date": "Datum",
    "municipality": "Gemeentenaam",
    "province": "Provincienaam",
    "report_type": "Type",
    "number": "Aantal",
    "number_cumulative": "AantalCumulatief",
}
# Header of the feed's optional municipality code column.
CODE_HEADER = "Gemeentecode"

REPORT_SCHEMA = (
    "report_date date, municipality string, municipality_code bigint, province string, "
    "report_type string, number int, number_cumulative int, received_at timestamp_ntz"
)
DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string"
)

# For each measure: the latest day's count, and the window's mean and standard deviation.
STATISTIC_COLUMNS = tuple(
    f"{measure}{suffix}" for measure in MEASURES for suffix in ("", "_avg", "_stddev")
)

# Join key that uniquely identifies a municipality across the reports, register and borders tables.
CODE_COLUMN = "municipality_code"

WINDOW_DAYS = 7

# Report dates start at midnight at this fixed UTC offset, regardless of daylight saving time.
UTC_OFFSET_HOURS = 2

# 7-day cases per 100,000 inhabitants at or above which a municipality is a hotspot.
ALERT_THRESHOLD = 250

SECOND_WAVE_START = date(2020, 7, 1)
CHART_MUNICIPALITIES = ("Amsterdam", "Rotterdam", "Utrecht")
