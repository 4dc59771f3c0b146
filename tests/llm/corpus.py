"""Test document builders. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOC_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi nu re sa ti vo ze an el ist or und ber".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOC_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def collect_column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs quoting, all set to the literal "mine"."""
    return df.withColumns(dict.fromkeys([*names, "odd. name"], F.lit("mine")))


def words(seed: object, n: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def prose(seed: object, n: int = 100) -> str:
    return " ".join(words(seed, n))


def uses_python_udf(df: DataFrame, capsys) -> bool:
    df.explain()
    return bool(re.search("Python|Pandas|InArrow", capsys.readouterr().out))


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def make_clustered_fingerprints(
    n: int, max_flips: int, bit_positions: Sequence[int] = range(64), n_centres: int = 3
) -> list[int]:
    """Generate fingerprints by flipping up to ``max_flips`` of the given bits in random centres."""
    rng = random.Random(9)
    centres = [0, -1, *(rng.getrandbits(64) for _ in range(n_centres))][:n_centres]
    flips = (rng.sample(bit_positions, rng.randint(0, max_flips)) for _ in range(n))
    return [
        signed(rng.choice(centres) ^ sum(2**bit for bit in flipped))
        for flipped in flips
    ]


def hamming_groups(rows: Sequence[tuple], radius: int) -> list[tuple]:
    """Label each ``(doc_id, fingerprint)`` with the minimum id in its connected component.

    Compares all pairs by brute force, connecting those within Hamming distance ``radius``.
    """
    fingerprints = np.array(sorted({fp for _, fp in rows if fp is not None}), np.int64)
    group_ids = np.arange(len(fingerprints))
    for fp in fingerprints:
        within_radius = np.bitwise_count((fingerprints ^ fp).view(np.uint64)) <= radius
        group_ids[np.isin(group_ids, group_ids[within_radius])] = group_ids[
            within_radius
        ].min()
    fp_to_group = dict(zip(fingerprints.tolist(), group_ids))
    min_doc_ids = {}
    for doc_id, fp in sorted(row for row in rows if None not in row):
        min_doc_ids.setdefault(fp_to_group[fp], doc_id)
    labelled = (
        (doc_id, fp, min_doc_ids.get(fp_to_group.get(fp), doc_id))
        for doc_id, fp in rows
    )
    return sorted(
        labelled, key=lambda row: [(value is not None, value) for value in row]
    )
