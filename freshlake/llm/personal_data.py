"""Finding and masking personal data.

Regular expressions propose spans of text, validators confirm them, and words nearby adjust a
score. Two groups of kinds come out of it:

- email and IP addresses, payment cards of 16 to 19 digits (Luhn checksum) and phone numbers with a
  country code: their form is proof enough, so every confirmed span counts;
- bank accounts (IBAN, mod-97 checksum), payment cards of 13 to 15 digits and phone numbers without a
  country code: these start from a lower score and count only where the score reaches
  ``LEAST_SCORE``, and only where they touch no span of the first group.

Only DataFrame functions are used. Offsets count code points; ends are exclusive. Spans of one kind
never overlap. Null and empty texts have no spans; repeated rows give the same spans.

The patterns are written so that no text takes quadratic time: a run of word characters or digits
is tried from its first character only, and repeated groups are possessive, which also keeps the
matcher's stack flat.

Bank accounts and short cards may be followed, or cards also preceded, by further capitals or digits: a
bank code, an expiry date. Their patterns look ahead over the longest span that could begin at a place, and
the checksum tells which of its possible ends is right.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlake.llm.text import let

#: Characters before and after a span in which context words are looked for.
NEARBY = 40
LEAST_SCORE = 0.8


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  #: what a text must contain for the pattern to have a chance
    score: float  #: of a confirmed span without context words
    context: str = ""  #: pattern of words that raise the score by CONTEXT_BONUS
    looks_ahead: bool = False  #: the pattern's first group, not its match, holds the span and one character more


CONTEXT_BONUS = 0.4

KINDS = (
    # \G lets an address start right after the previous one, inside the same run of characters.
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 1.0),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 1.0),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+", "", 1.0),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 1.0),
)

MORE_KINDS = (
    Kind("iban", r"(?s)\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+.?))[A-Z]", "", 0.9, r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b", True),
    Kind("short_card", r"(?s)(?<![0-9])(?=([0-9](?:[ -]?[0-9]){12,14}+.?))[0-9]", "", 0.5, r"(?i)\b(?:card|credit|debit|visa|amex|karte|carte|tarjeta)\b", True),
    Kind("local_phone", r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", "", 0.5, r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b"),
)

#: Countries by the length of their bank accounts (IBAN). Accounts of others may have any length.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Luhn checksum: from the right, every second digit is doubled, and digit sums add up to a multiple of ten."""
    value = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    places = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: value(c.cast("int"), i))
    return F.aggregate(places, F.lit(0), lambda a, x: a + x) % 10 == 0


def _mod97(text: Column) -> Column:
    """IBAN checksum: the first four characters go last, letters count 10 to 35, and the number leaves 1 modulo 97."""
    compact = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))
    step = lambda a, c: F.when(c.rlike("[0-9]"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step) == 1


def _is_valid(kind: str, match: Column) -> Column:
    digits = _digits(match)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "short_card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return _mod97(match) if kind == "iban" else F.lit(True)


def _confirmed(kind: str, ahead: Column) -> Column:
    """The longest valid span that ``ahead`` begins with and that ends with a word or number; empty if none does."""
    if kind == "iban":
        country = F.substr(ahead, F.lit(1), F.lit(2))
        fixed = {n: country.isin(names.split()) for n, names in IBAN_COUNTRIES.items()}
        other = ~country.isin(" ".join(IBAN_COUNTRIES.values()).split())
        ends = [(rf"^[A-Z0-9](?: ?[A-Z0-9]){{{n - 1}}}\b", fixed.get(n, F.lit(False)) | other) for n in range(34, 14, -1)]
    else:
        ends = [(rf"^[0-9](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])", F.lit(True)) for n in (15, 14, 13)]
    possible = F.array(*[F.when(fits, F.regexp_extract(ahead, pattern, 0)).otherwise("") for pattern, fits in ends])
    return F.coalesce(F.get(F.filter(possible, lambda m: (m != "") & _is_valid(kind, m)), F.lit(0)), F.lit(""))


def _without_overlaps(matches: Column) -> Column:
    """Matches in order of their start, without those that begin inside one before."""
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<match:string,start:int>>").alias("kept"))

    def step(a: Column, m: Column) -> Column:
        longer = F.struct((m["start"] + F.length(m["match"])).alias("end"), F.array_append(a["kept"], m).alias("kept"))
        return F.when(m["start"] < a["end"], a).otherwise(longer)

    return F.aggregate(matches, none, step)["kept"]


_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind. Where matches start follows from the lengths of the matches and
    of the pieces between them."""
    size = lambda x: F.length(x)

    def place(both: Column) -> Column:
        lengths = F.zip_with(F.transform(both["between"], size), F.transform(both["found"], size),
                             lambda gap, n: F.struct(gap.alias("gap"), n.alias("n")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        step = lambda a, x: F.struct((a["at"] + x["gap"] + F.coalesce(x["n"], F.lit(0))).alias("at"), F.array_append(a["starts"], a["at"] + x["gap"]).alias("starts"))
        starts = F.aggregate(lengths, start, step)["starts"]
        return F.zip_with(both["shown"], F.slice(starts, F.lit(1), F.size(both["found"])), lambda m, s: F.struct(m.alias("match"), s.alias("start")))

    matches = lambda group: F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(group))
    matched = let(F.struct(F.split(text, kind.pattern).alias("between"), matches(0).alias("found"), matches(int(kind.looks_ahead)).alias("shown")), place)
    if kind.looks_ahead:
        confirmed = F.transform(matched, lambda m: F.struct(_confirmed(kind.name, m["match"]).alias("match"), m["start"].alias("start")))
        valid = _without_overlaps(F.filter(confirmed, lambda m: m["match"] != ""))
    else:
        valid = F.filter(matched, lambda m: _is_valid(kind.name, m["match"]))

    def scored(m: Column) -> Column:
        end = m["start"] + F.length(m["match"])
        score = F.lit(kind.score)
        if kind.context:
            first = F.greatest(m["start"] - NEARBY, F.lit(0))
            near = F.concat_ws(" ", F.substr(text, first + 1, m["start"] - first), F.substr(text, end + 1, F.lit(NEARBY)))
            score = score + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), end.alias("end"), score.alias("score"))

    possible = text.contains(kind.hint) & text.rlike(kind.pattern) if kind.hint else text.rlike(kind.pattern)
    return F.when(possible, F.transform(valid, scored)).otherwise(F.array()).cast(_SPANS)


def find_spans(text: Column) -> Column:
    """Struct of two arrays of (kind, start, end, score): ``base`` for the kinds of the first group and
    ``more`` for those of the second, each by kind as listed, then start."""
    def more(t: Column, base: Column) -> Column:
        apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return F.filter(F.concat(*[_spans(t, k) for k in MORE_KINDS]), lambda s: (s["score"] >= LEAST_SCORE) & apart(s))

    body = F.coalesce(text, F.lit(""))
    return let(F.concat(*[_spans(body, k) for k in KINDS]), lambda base: F.struct(base.alias("base"), more(body, base).alias("more")))


def write_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, named
    for the one that starts first. Null stays null."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        part = F.concat(F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        parts = F.when(s["start"] < a["at"], a["parts"]).otherwise(F.array_append(a["parts"], part))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), parts.alias("parts"))

    joined = let(F.aggregate(ordered, start, step), lambda a: F.concat(F.array_join(a["parts"], ""), F.substr(text, a["at"] + 1)))
    return F.when(F.size(spans) == 0, text).otherwise(joined)


def mask_documents(docs: DataFrame) -> DataFrame:
    """All documents with personal data masked in ``text``; other columns stay as they are."""
    found = lambda t: let(find_spans(t), lambda s: F.concat(s["base"], s["more"]))
    return docs.withColumn("text", let(found(F.col("text")), lambda spans: masked(F.col("text"), spans)))


def document_spans(spark, tables_dir: str) -> DataFrame:
    """Personal data in every document of the ``documents`` table: counts of each kind of the first
    group, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    count = lambda spans, kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    row = let(find_spans(F.col("text")), lambda s: F.struct(
        *[count(s["base"], k.name) for k in KINDS], F.sha2(write_spans(s["base"]), 256).alias("base_sha256"), write_spans(F.concat(s["base"], s["more"])).alias("spans")))
    return docs.select("doc_id", row.alias("found")).select("doc_id", "found.*")
