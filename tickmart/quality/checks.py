"""Not-null and uniqueness checks."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tickmart.operators.joins import (
    is_broadcastable,
    broadcast_or_salted_join,
    semi_join_by_hash,
)
from tickmart.operators.stacking import union_by_name
from tickmart.sources.scratch import materialize, scratch_scope

# Number of failures by column and check name.
Failures = dict[tuple[str, str], int]


class QualityError(Exception):
    """Raised when any check fails. ``failures`` holds the result of every check, including those that passed."""

    def __init__(self, failures: Failures):
        failed_checks = [
            f"{check}({column}): {count}"
            for (column, check), count in failures.items()
            if count
        ]
        super().__init__(f"failed checks: {', '.join(failed_checks)}")
        self.failures = failures


@dataclass(frozen=True)
class Checks:
    """Unique key and not-null constraints for a table."""

    unique: str | None = None
    not_null: tuple[str, ...] = ()

    def names(self) -> list[tuple[str, str]]:
        """Return a (column, check name) pair for each check."""
        key_checks = [(self.unique, "unique")] if self.unique else []
        return key_checks + [(column, "not_null") for column in self.not_null]

    def run(self, df: DataFrame) -> Failures:
        """Count the failures for each check: rows with a null, or non-null key values that are duplicated.

        All checks share one scan that shuffles only key hashes. Full keys are compared only if a hash is duplicated.
        """
        if not self.names():
            return {}
        null_aggs = [
            count_if(isnull(column)).alias(f"{column}_nulls")
            for column in self.not_null
        ]
        if self.unique is None:
            return dict(zip(self.names(), df.agg(*null_aggs).first(), strict=True))
        hash_counts = df.groupBy(xxhash64(self.unique)).agg(
            F.count(self.unique).alias("_uses"), *null_aggs
        )
        null_totals = [zeroifnull(F.sum(f"{column}_nulls")) for column in self.not_null]
        duplicate_count, *null_row_counts = hash_counts.agg(
            count_if(col("_uses") > 1), *null_totals
        ).first()
        if duplicate_count:
            with scratch_scope(df.sparkSession):
                duplicate_count = find_duplicate_values(
                    df.select(self.unique), self.unique
                ).count()
        return dict(zip(self.names(), [duplicate_count, *null_row_counts], strict=True))

    def enforce(self, df: DataFrame, changed: DataFrame | None = None) -> None:
        """Run all checks and raise :class:`QualityError` if any fails.

        If ``changed`` is given, only rows with its keys can fail. This assumes the table was valid before the change.
        """
        if changed is not None and self.unique is not None:
            # Filtering on a large key set would shuffle full rows, while a full-table check shuffles only hashes.
            if not is_broadcastable(changed) and not any(self.run(df).values()):
                return
            df = semi_join_by_hash(df, changed, self.unique)
        failures = self.run(df)
        if any(failures.values()):
            raise QualityError(failures)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column of the given tables, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
            )
            for column in df.columns
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    profiles = union_by_name([profile_table(name, df) for name, df in tables.items()])
    return profiles.withColumn("passed", col("null_count") == 0)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of ``column`` with its total and distinct row counts.

    Duplicates are rare, so the first pass shuffles only key hashes. Full rows are compared only for
    duplicate hashes, which also rules out hash collisions.
    """
    hashed = df.filter(isnotnull(column)).withColumn("_hash", xxhash64(column))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(col("count") > 1).toDF("_hash", "_uses")
    )
    # Exact duplicates match on every column, so salt by input partition ID to distribute them.
    return (
        broadcast_or_salted_join(
            hashed,
            materialize(duplicate_hashes),
            "_hash",
            size="_uses",
            spread_by=spark_partition_id(),
        )
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(col(column).cast("string").alias("key_value"))
        .agg(F.sum("_copies").alias("occurrences"), F.count("*").alias("distinct_rows"))
        .filter(col("occurrences") > 1)
    )
