"""Lossless encoding of sales rows to reduce shuffle size.

A derived ID contains the row's store, customer, product and date, so a shuffle would carry each value twice,
and as text. The encoding bit-packs them into two bigints and stores the original columns relative to the ID.
All IDs are supported. IDs in other formats remain strings, so their rows save no space.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import row_changes
from tillhouse.operators.conform import conform

_ID, _TIME = "transaction_id", "transaction_date"
_STORE, _CUSTOMER, _PRODUCT = _NUMBERED = ("store_id", "customer_id", "product_id")
# Bit fields of each packed column, least significant first, as (source column, source bit offset, bit width).
# The bits that vary most are adjacent so that the remaining bits compress well.
_BIT_LAYOUT = {
    f"{_ID}_low": ((_PRODUCT, 0, 24), (_CUSTOMER, 0, 24), (_TIME, 0, 16)),
    f"{_ID}_high": ((_STORE, 0, 20), (_CUSTOMER, 24, 22), (_PRODUCT, 24, 22)),
}
# Matches derived IDs whose components fit the bit layout and round-trip exactly. Order IDs are packed with store 0.
_PACKABLE_ID_PATTERN = r"\A(?:batch-[1-9]\d{0,5}+|stream)-[1-9]\d{0,12}+-[1-9]\d{0,12}+-20\d\d-\d\d-\d\d[ -~]*+\z"
_MICROS_PER_DAY = 86_400_000_000
_REQUIRED_DTYPES = {
    (_TIME, "timestamp"),
    *((name, "string") for name in (_ID, *_NUMBERED)),
}

# Two encoded rows match on these columns if and only if their original IDs are equal.
ENCODED_KEY = (*_BIT_LAYOUT, _ID)


def can_encode(df: DataFrame) -> bool:
    """Return whether ``df`` has the ID, store, customer, product and timestamp columns with their conformed types."""
    return _REQUIRED_DTYPES.issubset(df.dtypes)


def encode_sales(sales: DataFrame) -> DataFrame:
    """Encode sales, preserving column positions and the sort order of values among rows with the same ID."""
    transaction_id = F.col(_ID)
    stream_id_body = F.when(
        transaction_id.startswith("stream"),
        F.concat(F.lit("0"), F.substr(transaction_id, F.lit(len("stream") + 1))),
    )
    id_body = F.when(
        transaction_id.rlike(_PACKABLE_ID_PATTERN),
        stream_id_body.otherwise(F.substr(transaction_id, F.lit(len("batch-") + 1))),
    )
    parsed_df = sales.withColumn("_numbers", id_body).withColumn(
        "_ids", F.substring_index("_numbers", "-", 3)
    )
    parsed_df = parsed_df.withColumn(
        "_time", F.substr("_numbers", F.octet_length("_ids") + 2)
    )
    parsed_df = parsed_df.withColumn(
        "_day", F.unix_date(F.substring("_time", 1, 10).try_cast("date"))
    )
    id_parts = {
        _STORE: F.substring_index("_ids", "-", 1),
        _CUSTOMER: F.substring_index(F.substring_index("_ids", "-", 2), "-", -1),
        _PRODUCT: F.substring_index("_ids", "-", -1),
    }
    is_packable = F.isnotnull("_day")
    parsed_df = parsed_df.withColumns(
        {f"_{name}": F.when(is_packable, part) for name, part in id_parts.items()}
    )
    id_values = {_TIME: F.col("_day"), **{name: F.col(f"_{name}") for name in id_parts}}
    encoded_columns = {
        _ID: F.when(is_packable, F.substr("_time", F.lit(11))).otherwise(
            transaction_id
        ),
        _TIME: F.unix_micros(_TIME) - _days_to_micros(F.col("_day")),
        **{
            name: _encode_relative_to_id(F.col(name), id_values[name])
            for name in _NUMBERED
        },
        **{
            packed_column: _pack_bits(packed_column, id_values)
            for packed_column in _BIT_LAYOUT
        },
    }
    return parsed_df.withColumns(encoded_columns).select(*sales.columns, *_BIT_LAYOUT)


def decode_sales(encoded_df: DataFrame) -> DataFrame:
    """Reverse :func:`encode_sales`, preserving any columns added after encoding."""
    return encoded_df.withColumns(
        {name: original(name) for name in (_ID, *_NUMBERED, _TIME)}
    ).drop(*_BIT_LAYOUT)


def original(name: str) -> Column:
    """Return an expression that decodes a column. Using it as a join or partition key does not increase shuffle size."""
    value = F.col(name)
    if name == _ID:
        store_id, *other_ids = (
            _unpack_bits(column).cast("string") for column in _NUMBERED
        )
        prefix = F.when(_unpack_bits(_STORE) == 0, "stream").otherwise(
            F.concat(F.lit("batch-"), store_id)
        )
        id_date = F.date_from_unix_date(_unpack_bits(_TIME))
        return F.when(id_date.isNull(), value).otherwise(
            F.concat(F.concat_ws("-", prefix, *other_ids, id_date), value)
        )
    if name in _NUMBERED:
        return F.when(value == "=", _unpack_bits(name).cast("string")).otherwise(
            F.substr(value, F.lit(2))
        )
    return (
        F.timestamp_micros(value + _days_to_micros(_unpack_bits(_TIME)))
        if name == _TIME
        else value
    )


def compute_row_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``row_changes`` between two versions of any table. Sales are encoded before comparison."""
    if list(keys) != [_ID] or not can_encode(new_df):
        return row_changes(old_df, new_df, keys)
    return decode_sales(
        row_changes(
            encode_sales(conform(old_df, new_df.schema)),
            encode_sales(new_df),
            ENCODED_KEY,
        )
    )


def _pack_bits(packed_column: str, id_values: Mapping[str, Column]) -> Column:
    packed = F.lit(0).cast("bigint")
    for name, source_offset, width in reversed(_BIT_LAYOUT[packed_column]):
        part = F.shiftright(id_values[name].cast("bigint"), source_offset).bitwiseAND(
            2**width - 1
        )
        packed = F.shiftleft(packed, width).bitwiseOR(part)
    return packed


def _unpack_bits(source_column: str) -> Column:
    parts = []
    for packed_column, fields in _BIT_LAYOUT.items():
        packed_offset = 0
        for name, source_offset, width in fields:
            if name == source_column:
                parts.append(
                    f"shiftleft(shiftright({packed_column}, {packed_offset}) & {2**width - 1}, {source_offset})"
                )
            packed_offset += width
    return F.expr(" | ".join(parts))


def _encode_relative_to_id(value: Column, id_value: Column) -> Column:
    """Encode ``value`` as ``=`` if it equals ``id_value``, otherwise prefix it with ``<`` or ``>``. Preserves sort order."""
    return F.when(value == id_value, "=").otherwise(
        F.concat(F.when(value < id_value, "<").otherwise(">"), value)
    )


def _days_to_micros(days: Column) -> Column:
    return F.coalesce(days, F.lit(0)) * _MICROS_PER_DAY
