"""Device id predicates and parsing. Ids are compared as exact strings: ``007`` is not ``7``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

from dustline.functions.sql import literal
from dustline.schema import Site


def is_outdoor(site: Site) -> Column:
    """Return true for the site's outdoor sensor."""
    return expr(f"device = {literal(site.outdoor_device)}")


def is_indoor(site: Site) -> Column:
    """Return true unless the id starts with the outdoor sensor's id, a prefix its spares and copies share."""
    return expr(f"NOT startswith(device, {literal(site.outdoor_device)})")


def has_device_id() -> Column:
    """Return false if the id is null, empty or ``None``, the missing-value markers in flat exports."""
    return expr("device IS NOT NULL AND device NOT IN ('', 'None')")


def percent_decode(path: str) -> Column:
    """Decode a Spark-escaped path. Spark does not escape ``+``, which a URL decoder would turn into a space."""
    return expr(f"url_decode(replace({path}, '+', '%2B'))")


def file_stem(file_name: str) -> Column:
    """Strip the trailing ``.csv`` from a file name."""
    return regexp_replace(expr(file_name), r"\.csv\z", "")


def device_from_file_name(file_name: str) -> Column:
    """Extract the room monitor id from a file name, removing browser download counters as in ``room (2).csv``."""
    base_name = regexp_replace(file_stem(file_name), r"\([0-9]+\)", "")
    return regexp_replace(base_name, r"(?U)\A\s+|\s+\z", "")
