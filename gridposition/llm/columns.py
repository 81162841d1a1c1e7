"""Pass a caller's columns through an operator without colliding with its internal column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

_PACKED_COLUMN = "aside"


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def pack_other_columns(df: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and pack all other columns into a single struct."""
    other_cols = [_quoted_col(name) for name in df.columns if name not in required_cols]
    return df.select(
        *required_cols,
        *([struct(*other_cols).alias(_PACKED_COLUMN)] if other_cols else [])
    )


def unpack_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Reverse ``pack_other_columns``, restoring the columns of ``original_df`` in order."""
    packed_cols = (
        df.schema[_PACKED_COLUMN].dataType.names if _PACKED_COLUMN in df.columns else []
    )
    return df.select(
        *(
            col(_PACKED_COLUMN)[name].alias(name) if name in packed_cols else name
            for name in original_df.columns
        )
    )
