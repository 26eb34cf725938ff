"""Extension points for user code: a per-row flat map and a per-key group reduce.

Both cross into Python workers through Arrow batches, so they are reserved for logic
the built-in expressions cannot state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import corpusflow


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Workers then need no installed copy of the package to run a pandas step.
    """
    cloudpickle.register_pickle_by_value(corpusflow)


def custom_flat_map(
    df: DataFrame,
    fn: Callable[[dict[str, Any], Any], Iterable[tuple]],
    schema: StructType | str,
    setup: Callable[[], Any] | None = None,
) -> DataFrame:
    """Apply ``fn(row, state)`` to every row; it may emit any number of output rows.

    ``setup()`` runs once per task (for example to compile a pattern or load a
    dictionary) and its result is passed to every call as ``state``.
    """
    ship_code()
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        for batch in batches:
            out = [r for row in batch.to_dict("records") for r in fn(row, state)]
            yield pd.DataFrame.from_records(out, columns=names)

    return df.mapInPandas(run, out_schema)


def custom_group_reduce(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    combine: bool = False,
) -> DataFrame:
    """Apply ``fn`` to all rows of each key; it returns any rows, or none.

    A group is handed to ``fn`` as one pandas DataFrame.  When ``fn`` is a combiner
    (its output has the input's schema and reducing partial results gives the same
    answer, as for sums), ``combine=True`` first reduces every key inside each Arrow
    batch, before the shuffle: no task holds more than a batch there, and the final
    call for a hot key sees one partial result per batch instead of all its rows.
    """
    ship_code()
    if combine:
        names = list(keys)

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                groups = batch.groupby(names, sort=False, dropna=False)
                reduced = [fn(group.reset_index(drop=True)) for _, group in groups]
                if reduced:
                    yield pd.concat(reduced, ignore_index=True)

        df = df.mapInPandas(partial, schema)
    return df.groupBy(*keys).applyInPandas(fn, schema)
