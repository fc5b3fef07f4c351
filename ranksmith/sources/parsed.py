"""Result of parsing raw lines: accepted rows and quarantined rejects."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OUTCOME = "outcome"


@dataclass(frozen=True)
class Parsed:
    """Typed rows that parsed and the rejects, each with a ``reason``.

    Both frames come from one labelled projection of the input, so every
    input row lands in exactly one of them.
    """

    rows: DataFrame
    rejects: DataFrame
    labelled: DataFrame | None = field(default=None, compare=False)
    row_cols: tuple[str, ...] = ()
    reject_cols: tuple[str, ...] = ()

    def counts(self) -> DataFrame:
        """One row per outcome (``parsed`` or the reject reason) with its count."""
        return (
            self.rows.select(F.lit("parsed").alias("outcome"))
            .unionByName(self.rejects.select(F.col("reason").alias("outcome")))
            .groupBy("outcome")
            .count()
        )

    def with_rejects(self, lines: DataFrame, reason: str) -> Parsed:
        """The same with further raw lines among the rejects."""
        more = lines.select(*self.reject_cols).withColumn("_reason", F.lit(reason))
        labelled = self.labelled.unionByName(more, allowMissingColumns=True)
        return split_labelled(labelled, "_reason", list(self.row_cols), list(self.reject_cols))

    def write_rejects(self, path: str, mode: str = "errorifexists") -> None:
        """Write the quarantine as Parquet to ``path``."""
        self.rejects.write.mode(mode).parquet(path)

    def write_split(self, path: str) -> Parsed:
        """Parse once: write rows and rejects to ``path`` in one pass, read them back.

        The folder gets ``outcome=parsed`` (the typed rows) and
        ``outcome=rejected`` (raw columns and reason).  The returned
        ``Parsed`` reads from the written table, so later steps neither parse
        the input again nor depend on its lineage.
        """
        if self.labelled is None:
            raise ValueError("write_split needs the labelled frame")
        reason = F.col("_reason")
        ok = reason.isNull()
        columns = [
            *[F.when(ok, F.col(c)).alias(c) for c in self.row_cols if c not in self.reject_cols],
            *[
                (F.col(c) if c in self.row_cols else F.when(~ok, F.col(c))).alias(c)
                for c in self.reject_cols
            ],
            reason.alias("reason"),
            F.when(ok, F.lit("parsed")).otherwise(F.lit("rejected")).alias(_OUTCOME),
        ]
        labelled = self.labelled.select(*columns)
        labelled.write.partitionBy(_OUTCOME).parquet(path)
        # With the schema, an input without rows reads back as well.
        table = self.labelled.sparkSession.read.schema(labelled.schema).parquet(path)
        rows = table.where(F.col(_OUTCOME) == F.lit("parsed")).select(*self.row_cols)
        rejects = table.where(F.col(_OUTCOME) == F.lit("rejected")).select(*self.reject_cols, "reason")
        return Parsed(rows, rejects)


def split_labelled(labelled: DataFrame, reason_col: str, row_cols: list[str], reject_cols: list[str]) -> Parsed:
    """Split a frame carrying a null-or-reason column into a ``Parsed``."""
    if reason_col != "_reason":
        labelled = labelled.withColumnRenamed(reason_col, "_reason")
    rows = labelled.where(F.col("_reason").isNull()).select(*row_cols)
    rejects = labelled.where(F.col("_reason").isNotNull()).select(
        *reject_cols, F.col("_reason").alias("reason")
    )
    return Parsed(rows, rejects, labelled, tuple(row_cols), tuple(reject_cols))
