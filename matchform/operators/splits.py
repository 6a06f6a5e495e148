"""Split matches chronologically into warm-up, training and test sets, and assign folds and samples by hash."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from matchform.functions.hashing import DEFAULT_SEED, shuffle_key
from matchform.functions.literals import number, quoted
from matchform.operators.blocks import with_row_index
from matchform.operators.selection import keys_at_ranks
from matchform.session import materialize

DAY_NUMBER = "_day_number"
TIME_ORDER = (DAY_NUMBER, "match_num", "match_id")
_NULL_DATE_SENTINEL = 2**31 - 1


@dataclass(frozen=True)
class DatasetSplit:
    """A DataFrame with the ``split`` and ``TIME_ORDER`` columns, plus the row count of each split."""

    rows: DataFrame
    n_warmup: int
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")

    def with_rows(self, df: DataFrame) -> DatasetSplit:
        """Return a copy backed by a transformed DataFrame, keeping the split sizes."""
        return replace(self, rows=df)

    def drop_warmup(self) -> DatasetSplit:
        return replace(self, rows=self.rows.where("split != 'warmup'"), n_warmup=0)

    def numbered(self, index_col: str) -> DataFrame:
        """Return the rows with a zero-based chronological row index."""
        return with_row_index(
            self.rows,
            TIME_ORDER,
            name=index_col,
            n_rows=self.n_warmup + self.n_train + self.n_test,
        )

    def around_boundary(self, n: int = 500) -> DataFrame:
        """Return the last ``n`` training and first ``n`` test rows; ``row_offset`` is 0 for the first test row."""
        train_tail = top_rows(self.train, TIME_ORDER, n, "row_offset", descending=True)
        test_head = top_rows(self.test, TIME_ORDER, n, "row_offset")
        return train_tail.withColumn("row_offset", -col("row_offset")).unionByName(
            test_head.withColumn("row_offset", col("row_offset") - 1)
        )


def split_by_time(
    df: DataFrame,
    train_frac: float = 0.8,
    warmup: int = 0,
    max_warmup_frac: float = 0.1,
    date_col: str = "pseudo_date",
) -> DatasetSplit:
    """Label the earliest rows as warm-up, the first ``train_frac`` of the rest as training, and the latest as test.

    Null dates sort last, and split sizes are rounded down. Only the sort keys of the boundary rows are looked up. Rows
    are labelled by comparison with those keys, so the table is neither sorted nor shuffled.
    """

    def boundary_ranks(n: int) -> tuple[int, int]:
        n_warmup = min(warmup, int(n * Fraction(str(max_warmup_frac))))
        return n_warmup, n_warmup + int((n - n_warmup) * Fraction(str(train_frac)))

    keyed_df = df.withColumn(
        DAY_NUMBER,
        expr(f"coalesce(unix_date({quoted(date_col)}), {_NULL_DATE_SENTINEL})"),
    )
    n, keys = keys_at_ranks(
        keyed_df,
        TIME_ORDER,
        lambda n: [rank for rank in boundary_ranks(n) if 0 < rank < n],
    )

    def before_sql(rank: int) -> str:
        if rank not in keys:
            return str(rank > 0)
        predicate = "FALSE"
        for name, value in reversed(list(zip(TIME_ORDER, map(number, keys[rank])))):
            predicate = f"({name} < {value} OR {name} = {value} AND {predicate})"
        return predicate

    train_start, test_start = boundary_ranks(n)
    split_sql = f"CASE WHEN {before_sql(train_start)} THEN 'warmup' WHEN {before_sql(test_start)} THEN 'train' ELSE 'test' END"
    return DatasetSplit(
        keyed_df.withColumn("split", expr(split_sql)),
        train_start,
        test_start - train_start,
        n - test_start,
    )


def top_rows(
    df: DataFrame,
    order_by: Sequence[str],
    n: int,
    rank_col: str,
    descending: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows by a unique sort key, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by, ascending=not descending).limit(n)
    entries = collect_list(
        struct(struct(*order_by).alias("place"), struct("*").alias("row"))
    )
    ranked_df = top_df.agg(
        sort_array(entries, asc=not descending).alias("entries")
    ).select(posexplode("entries"))
    return ranked_df.selectExpr("col.row.*", f"pos + 1 AS {quoted(rank_col)}")


def sample_exact(
    df: DataFrame,
    size: int = 10_000,
    key_col: str = "match_id",
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` rows (all rows if there are fewer), numbered by ``sample_no``.

    Selects the rows with the smallest shuffle keys. The keys are uniformly distributed, so rows are pre-filtered with
    a conservative threshold before ranking. Falls back to ranking all rows if too few pass the filter.
    """
    hashed_df = df.withColumn("_shuffle", shuffle_key(key_col, seed))
    fraction = (3 * size + 100) / max(df.count() if n_rows is None else n_rows, 1)
    if fraction < 1:
        candidates_df = materialize(
            hashed_df.where(col("_shuffle") < f"{int(fraction * 16**32):032x}")
        )
        hashed_df = candidates_df if candidates_df.count() >= size else hashed_df
    return top_rows(hashed_df, ["_shuffle", key_col], size, "sample_no").drop(
        "_shuffle"
    )


def with_stratified_folds(
    df: DataFrame,
    label_col: str,
    n_folds: int = 5,
    key_col: str = "match_id",
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Assign a ``fold`` round-robin in hash order within each class, so per-class fold sizes differ by at most one."""
    hashed_df = df.withColumn("_shuffle", shuffle_key(key_col, seed))
    indexed_df = with_row_index(
        hashed_df, ["_shuffle", key_col], keys=[label_col], name="fold", n_rows=n_rows
    )
    return indexed_df.withColumn("fold", expr(f"int(fold % {n_folds})")).drop(
        "_shuffle"
    )
