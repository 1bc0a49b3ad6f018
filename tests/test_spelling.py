"""Check spelling suggestions against brute-force pairwise edit distances. All names are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from shelfcast.operators.spelling import suggest_spellings
from shelfcast.plans.quality import market_name_repairs
from tests.compare import values
from tests.tables import write_tables


def reference_edit_distance(source: str, target: str) -> int:
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_suggestions_match_brute_force_reference(spark):
    rng = random.Random(0)
    name_counts = {
        "".join(rng.choices("aabAéÉ🙂İΣ (\t", k=rng.randrange(6))): rng.randrange(1, 6)
        for _ in range(400)
    }
    normalized_names = {
        name: name.split("(")[0].strip(" ").lower() for name in name_counts
    }
    expected = []
    for name, normalized in normalized_names.items():
        candidates = [
            (
                -count,
                other,
                reference_edit_distance(normalized, normalized_names[other]),
            )
            for other, count in name_counts.items()
            if count > name_counts[name]
        ]
        matches = [
            candidate
            for candidate in candidates
            if normalized and normalized_names[candidate[1]] and candidate[2] <= 1
        ]
        expected.append(
            (name, name_counts[name], *min(matches, default=[None] * 3)[1:])
        )
    names_df = spark.createDataFrame(
        pa.table({"name": list(name_counts), "uses": list(name_counts.values())})
    )
    assert values(suggest_spellings(names_df, "name", F.col("uses"))) == sorted(
        expected
    )


def test_suggestions_use_counts_from_both_tables_and_are_not_transitive(
    spark, tmp_path
):
    names = ["Álamo", "Alamo", " ÁLAMO (closed)", "Alam", None, "(?)"]
    stores = [(row, 1, "North", name) for row, name in enumerate(names)]
    offers = [
        (row, 10, name, None) for row, name in enumerate(["Álamo", "Álamo", "Alamo"])
    ]
    assert values(
        market_name_repairs(
            spark, write_tables(tmp_path, store_catalog=stores, offer_calendar=offers)
        )
    ) == [
        (" ÁLAMO (closed)", 1, 0, "Álamo", 0),
        ("(?)", 1, 0, None, None),
        ("Alam", 1, 0, "Alamo", 1),
        ("Alamo", 1, 1, "Álamo", 1),
        ("Álamo", 1, 2, None, None),
    ]
