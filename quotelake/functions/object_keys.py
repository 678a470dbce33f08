"""Build and parse lake object keys, normally formatted as `<symbol>/<epoch seconds>.json`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUFFIX = ".json"
_MAX_FOLDER_NAME_LENGTH = 40


def object_key(symbol: Column, epoch_seconds: Column) -> Column:
    """Build a quote's object key from its symbol and epoch timestamp."""
    return F.concat(symbol, F.lit("/"), epoch_seconds, F.lit(_SUFFIX))


def extract_key_folder(key: Column | str = "object_key") -> Column:
    """Return the prefix before the first slash, or the whole key if it has no slash."""
    return F.substring_index(key, "/", 1)


def extract_key_time(key: Column | str = "object_key") -> Column:
    """Parse epoch seconds from the key's file name; return null for marker files, temporary files and copies."""
    stem = F.replace(F.substring_index(key, "/", -1), F.lit(_SUFFIX), F.lit(""))
    return F.when(stem.rlike(r"\A[0-9]{1,18}\z"), stem.try_cast("bigint"))


def safe_directory_name(folder: Column) -> Column:
    """Return a filesystem-safe directory name, hashing `folder` if it is too long or has unsafe characters."""
    is_safe = folder.rlike(
        rf"\A[A-Za-z0-9][A-Za-z0-9._-]{{0,{_MAX_FOLDER_NAME_LENGTH - 1}}}\z"
    )
    return F.when(is_safe, folder).otherwise(F.concat(F.lit("~"), F.md5(folder)))
