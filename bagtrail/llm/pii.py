"""Personal data in texts, found by anchors.

One Aho-Corasick pass finds what such data can't do without: an at-sign, a plus, digits, a URL
scheme or a word that announces an identifier. From each anchor a small parser reads outwards to the
boundaries and validates what it read, so text without anchors is passed over once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = 4
CUES = ("account", "Account", "ACCOUNT", "acct", "Acct", "IBAN", "iban", "passport", "Passport", "SSN")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:]{1,64}:[^\s/?#@]{1,64}@")
ACCOUNT = re.compile(r"(?:[ .:#=]|no|No|number|id){1,6}([A-Z0-9][A-Z0-9-]{6,33})(?![A-Za-z0-9])")
IBAN_START = re.compile(r"(?:[ .:#=]|no|No|number|id){1,6}([A-Z]{2})[0-9]{2}")
# Characters of an IBAN by country, spaces not counted.
IBAN_LENGTHS = {country: int(n) for n, countries in (x.split(":") for x in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG",
    "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV",
    "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
IBANS = {n: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{n - 1}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, parser in [("@", "email"), ("+", "phone"), ("://", "login"), *[(d, "digit") for d in DIGITS],
                         *[(c, "account") for c in CUES]]:
        found.add_word(word, parser)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def read_iban(text: str, at: int) -> tuple[int, int] | None:
    """Span of the IBAN that a cue ending at ``at`` announces, printed in groups or not.

    The country's length tells where it ends, and its check digits must hold.
    """
    head = IBAN_START.match(text, at)
    if head is None or head[1] not in IBAN_LENGTHS:
        return None
    m = IBANS[IBAN_LENGTHS[head[1]]].match(text, head.start(1))
    if m is None:
        return None
    number = m[0].replace(" ", "")
    return m.span() if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1 else None


def find_personal_data(text: str | None, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by kind and start; none for a null text.

    Spans of one kind don't overlap: each parser goes on where its last candidate ended, valid or not.
    """
    text = text or ""
    spans: list[tuple[int, int, int]] = []
    done = dict.fromkeys(KINDS, 0)
    for end, parser in automaton.iter(text):
        if parser == "digit":
            if end >= done["card"] and (m := CARD.match(text, end)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    spans.append((2, end, m.end()))
            if end >= done["ip"] and (end == 0 or text[end - 1] not in DIGITS) and (m := ADDRESS.match(text, end)):
                done["ip"] = m.end()
                if all(len(p := part.lstrip("0") or "0") <= 3 and int(p) <= 255 for part in m[0].split(".")):
                    spans.append((1, end, m.end()))
        elif parser == "email":
            start = end
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < end and (m := DOMAIN.match(text, end + 1)):
                done["email"] = m.end()
                spans.append((0, start, m.end()))
        elif parser == "phone":
            if m := PHONE.match(text, end):
                if 8 <= sum(c in DIGITS for c in m[0]) <= 15:
                    spans.append((3, end, m.end()))
        elif parser == "login":
            if m := LOGIN.match(text, end + 1):
                spans.append((4, end + 1, m.end() - 1))
        elif end >= done["account"] and (iban := read_iban(text, end + 1)):
            done["account"] = iban[1]
            spans.append((5, *iban))
        elif end >= done["account"] and (m := ACCOUNT.match(text, end + 1)):
            if sum(c in DIGITS for c in m[1]) >= 6:
                done["account"] = m.end()
                spans.append((5, m.start(1), m.end(1)))
    return sorted(spans)


def redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span replaced by its kind; overlapping spans are replaced together."""
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def map_texts(df: DataFrame, schema: str, rows: Callable[[list], dict[str, list]]) -> DataFrame:
    """Replace the column ``text`` by what ``rows`` makes of the texts and their spans; others pass through."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = anchors()
        for frame in frames:
            found = [(t, find_personal_data(t, automaton)) for t in frame["text"]]
            yield frame.drop(columns="text").assign(**rows(found))

    rest = [f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name != "text"]
    return df.mapInPandas(run, ", ".join([*rest, schema]))


@F.pandas_udf(StringType())
def redact_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    automaton = anchors()
    for batch in texts:
        yield pd.Series([redact(t, find_personal_data(t, automaton)) for t in batch], dtype=object)


def redact_documents(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data in the text replaced by placeholders such as ``[EMAIL]``.

    All rows stay, repeated ones too, and so do null and empty texts. Only the text goes to Python; the other
    columns, whatever their names and types, are unchanged. An empty table gives an empty one.
    """
    return documents.withColumn(text_col, redact_texts(F.col(f"`{text_col}`")))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: spans by base kind, a digest of the base spans, and all spans."""
    def text_of(spans: list) -> str:
        return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)

    def rows(found: list) -> dict[str, list]:
        spans = [s for _, s in found]
        counts = {f"n_{KINDS[k]}": [sum(x[0] == k for x in s) for s in spans] for k in range(BASE_KINDS)}
        base = [text_of([x for x in s if x[0] < BASE_KINDS]).encode() for s in spans]
        return counts | {"base_sha256": [hashlib.sha256(b).hexdigest() for b in base],
                         "spans": [text_of(s) for s in spans]}

    schema = ", ".join([*[f"n_{k} long" for k in KINDS[:BASE_KINDS]], "base_sha256 string", "spans string"])
    return map_texts(documents.select("doc_id", "text"), schema, rows)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
