"""Map the extra columns of option chain sheets, which vary by section, to export columns."""

from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_keys, struct

# The spreadsheet column limit. A wider export would be unusable.
MAX_EXTRA_COLUMNS = 16_384


def resolve_extra_column_names(
    contracts: DataFrame, reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map each key in the contracts' ``extras``, in code point order, to a unique column name.

    The key is used as is, with a numeric suffix added on a case-insensitive name collision.
    """
    distinct_keys = contracts.select(explode(map_keys("extras"))).distinct()
    extra_names = sorted(
        name for (name,) in distinct_keys.limit(MAX_EXTRA_COLUMNS + 1).collect()
    )
    if len(extra_names) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The sheets have more than {MAX_EXTRA_COLUMNS} different extra columns."
        )
    column_mapping = {}
    used_names = {name.casefold() for name in reserved_names}
    for name in extra_names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        column_mapping[name] = next(
            column for column in candidates if column.casefold() not in used_names
        )
        used_names.add(column_mapping[name].casefold())
    return column_mapping


def expand_extras(column_mapping: Mapping[str, str]) -> list[Column]:
    """Return one string column per ``extras`` key, null where a contract lacks that key."""
    return [
        col("extras")[lit(name)].alias(column)
        for name, column in column_mapping.items()
    ]


def pack_extras(column_mapping: Mapping[str, str]) -> Column:
    """Pack a row's non-empty extra columns into an array of ``name`` and ``value`` structs."""
    entries = (
        struct(lit(name), col(f"`{column.replace('`', '``')}`"))
        for name, column in column_mapping.items()
    )
    entry_type = "struct<name: string, value: string>"
    entry_array = array(*(entry.cast(entry_type) for entry in entries)).cast(
        f"array<{entry_type}>"
    )
    return F.filter(entry_array, lambda entry: entry["value"] != "")
