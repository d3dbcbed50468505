"""Build and parse the archive's object keys for daily location files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, month, regexp_replace, when, year

# Archive layout: one gzip CSV file per location and day.
KEY_PREFIX = "records/csv.gz"
_KEY_FORMAT = (
    KEY_PREFIX
    + "/locationid=%1$d/year=%2$04d/month=%3$02d/location-%1$d-%2$04d%3$02d%4$02d.csv.gz"
)
_FILE_NAME_PATTERN = r"^location--?[0-9]+-([0-9]{4})([0-9]{2})([0-9]{2})\.csv\.gz$"


def archive_key(location_id: Column | str, day: Column | str) -> Column:
    """Build the object key for a location and date."""
    return format_string(_KEY_FORMAT, location_id, year(day), month(day), F.day(day))


def parse_file_date(file_name: Column) -> Column:
    """Parse the date from a daily file name, or return null if the name does not match."""
    return when(
        file_name.rlike(_FILE_NAME_PATTERN),
        regexp_replace(file_name, _FILE_NAME_PATTERN, "$1-$2-$3").try_cast("date"),
    )
