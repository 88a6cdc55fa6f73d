"""Customer deduplication and cleaning."""

import random
from collections import defaultdict

from ledgerflow.operators.customers import clean_customers, customer_history, deduplicate_customers

SCHEMA = "customer_id bigint, full_name string, email string, phone string, signup_date string, source_seq bigint"


def _latest(versions):
    """The rule in plain words: the greatest real date wins, an undated record only among its like,
    and of equals the one written last."""
    real = [v for v in versions if v[4] and v[4][:2] == "20"]
    day = max((v[4] for v in real), default=None)
    return max((v for v in versions if v[4] == day or (day is None)), key=lambda v: v[5])


def test_one_record_is_left_of_each_customer(spark):
    # Made-up versions of forty customers; id 0 stands for records without an id.
    draw = random.Random(8)
    dates = ["2031-02-03", "2031-02-04", "2030-12-31", "soon", None]
    rows = [(draw.randrange(40) or None, f"v{seq}", None, None, draw.choice(dates), seq) for seq in range(300)]
    versions = defaultdict(list)
    for row in rows:
        versions[row[0]].append(row)
    draw.shuffle(rows)
    left = deduplicate_customers(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {r.customer_id: r.source_seq for r in left.collect()} == {c: _latest(v)[5] for c, v in versions.items()}


def test_clean_customers_picks_the_record_first_and_then_cleans_it(spark):
    # Made-up records: three versions of one customer, whose latest has no e-mail address.
    versions = [
        (70, "Ada L.", "ada@old.example", "1", "2030-05-05", 4),
        (70, "Ada Lund", " ", "x 22-33", "2031-01-31", 5),
        (70, "A. Lund", "ada@undated.example", "3", "someday", 6),
    ]
    cleaned = clean_customers(spark.createDataFrame(versions, SCHEMA))
    assert [(r.full_name, r.email, r.phone) for r in cleaned.collect()] == [("Ada Lund", "unknown@domain.com", "2233")]
    assert "source_seq" not in cleaned.columns


def test_newer_record_keeps_its_own_gaps(spark):
    df = spark.createDataFrame(
        [(3, "C", "old@example.com", "5551234567", "2023-01-01", 0), (3, "C", None, None, "2023-03-01", 1)], SCHEMA
    )
    row = clean_customers(df).first()
    assert row.email == "unknown@domain.com" and row.phone is None


def test_cleaning_twice_changes_nothing(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame(
        [(1, " A ", " \tx@example.com\n", "+1 (555) 000-1111", "2023-01-01", 0), (2, "B", "", "ext", None, 1)], SCHEMA
    )
    once = clean_customers(df)
    twice = clean_customers(once.withColumn("source_seq", once.customer_id))
    assert sorted(once.collect()) == sorted(twice.select(*once.columns).collect())


def test_history_marks_the_dimension_row_current(spark):
    dates = ["2031-01-15", None, "2031-06-01", "2031-06-01"]
    versions = spark.createDataFrame([(5, f"v{seq}", None, None, day, seq) for seq, day in enumerate(dates)], SCHEMA)
    rows = sorted(customer_history(versions).collect(), key=lambda r: r.version_no)
    assert [r.source_seq for r in rows] == [1, 0, 2, 3]
    assert [r.is_current for r in rows] == [False, False, False, True]
