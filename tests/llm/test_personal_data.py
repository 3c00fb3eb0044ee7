import hashlib
import re

import pytest
from pyspark.sql import functions as F

from freshlake.llm import personal_data as pd

# Made-up addresses, numbers and accounts; none belongs to anyone.
TEXTS = [
    None,
    "",
    "write to ann.b+x@mail.example.com, or a@b.cc_d@e.ff; not a@b or @c.de or x@@y.zz",
    "a@b.c" + ".d" * 20_000,
    "z" * 200_000,
    "hosts 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8 and 0000.1.2.003 1.2.3",
    "card 4111 1111 1111 1111 ok, 4111 1111 1111 1112 not, 4111-1111-1111-1111, 41111111111111114111111111111111",
    "phone +1 (309) 555-7741 and +49 30 123456, +12 3, +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7",
    "naïve 🙂 +44 20 7946 0958 é x@ÿ.com é@mail.org",
    "7" * 50_000,
]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def slow_base(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda m: re.sub("[^0-9]", "", m)
    valid = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)),
        "phone": lambda m: 8 <= len(digits(m)) <= 15,
    }
    quick = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() if quick[k] in (text or "")
                    for m in re.finditer(p, text or "") if valid[k](m[0]))


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    spans = docs.select("doc_id", pd.find_spans(F.col("text")).alias("s"))
    return {r.doc_id: r for r in spans.select("doc_id", pd.write_spans(F.col("s.base")).alias("base"), pd.write_spans(F.col("s.more")).alias("more")).collect()}


def test_base_spans_equal_plain_regular_expressions(found):
    for i, text in enumerate(TEXTS):
        assert found[i].base == slow_base(text), (text or "")[:60]


def test_digests_of_documents(spark, tmp_path):
    spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in pd.document_spans(spark, str(tmp_path)).collect():
        want = slow_base(TEXTS[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest() and r.spans.startswith(want)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [want.count(k + ":") for k in ("email", "ip", "card", "phone")]


def test_checksums_and_context_confirm_further_kinds(spark):
    rows = [
        ("pay to DE89 3704 0044 0532 0130 00 today", "iban:7:34"),
        ("pay to DE88 3704 0044 0532 0130 00 today", ""),
        ("my amex card is 378282246310005", "short_card:16:31"),
        ("part 378282246310005 of the series", ""),
        ("call 309-555-7741 now", "local_phone:5:17"),
        ("order 309-555-7741 now", ""),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "i long, text string")
    got = docs.select("i", pd.write_spans(pd.find_spans(F.col("text"))["more"]).alias("s")).orderBy("i").collect()
    assert [r.s for r in got] == [want for _, want in rows]


def test_accounts_and_cards_end_before_further_capitals_and_digits(spark):
    # Well-known example numbers; none belongs to anyone.
    rows = [
        ("DE89370400440532013000 Please pay", "[IBAN] Please pay"),
        ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "[IBAN] BIC COBADEFFXXX"),
        ("GB82 WEST 1234 5698 7654 32 DE89370400440532013000 2024", "[IBAN] [IBAN] 2024"),
        ("DE89370400440532013000Please", "DE89370400440532013000Please"),
        ("DE89370400440532013000please", "DE89370400440532013000please"),
        ("card 378282246310005 12/26", "card [SHORT_CARD] 12/26"),
        ("card 3782 822463 10005 12/26", "card [SHORT_CARD] 12/26"),
        ("card 4222222222222 12/26", "card [SHORT_CARD] 12/26"),
        ("amex 12 378282246310005 371449635398431", "amex 12 [SHORT_CARD] [SHORT_CARD]"),
        ("1 2 3 " * 5_000, "1 2 3 " * 5_000),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "i long, text string")
    assert [r.text for r in pd.mask_documents(docs).orderBy("i").collect()] == [want for _, want in rows]


def test_masking_keeps_rows_columns_and_clean_texts(spark):
    rows = [(1, "mail a@b.com or +1 (309) 555-7741.", 3), (1, "mail a@b.com or +1 (309) 555-7741.", 3), (2, "nothing here", 4), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = pd.mask_documents(docs)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=str) == sorted([(1, "mail [EMAIL] or [PHONE].", 3)] * 2 + [(2, "nothing here", 4), (None, None, None)], key=str)
    assert pd.mask_documents(docs.limit(0)).count() == 0


def test_overlapping_spans_are_masked_once(spark):
    spans = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(a).alias("start"), F.lit(b).alias("end")) for k, a, b in [("card", 4, 9), ("ip", 2, 6), ("phone", 12, 13)]])
    assert spark.range(1).select(pd.masked(F.lit("0123456789abcdef"), spans)).first()[0] == "01[IP]9ab[PHONE]def"
