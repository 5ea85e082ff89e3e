"""Row-level helpers for checking nulls and exploding one row into several."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Test that all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def explode_rows(names: Sequence[str], *rows: Sequence[Column | str]) -> Column:
    """Explode each row into ``rows`` with columns ``names``, avoiding a union's repeated scans."""

    def to_struct(values: Sequence[Column | str]) -> Column:
        columns = (
            F.col(value) if isinstance(value, str) else value for value in values
        )
        return F.struct(
            *(c.alias(name) for name, c in zip(names, columns, strict=True))
        )

    return F.inline(F.array(*map(to_struct, rows)))
