"""Finding passwords, keys and other secrets in texts.

Fixed patterns find credentials by their form. Beside them, strings that could
be a key (long, with letters and digits) are scanned with a sliding window:
the Shannon entropy of the window's characters is kept up to date from the
counts of the character that enters and the one that leaves, and windows that
look random for their character class are reported. An allow-list suppresses
harmless ones, such as UUIDs. Everything runs as column expressions.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets with a fixed form, in the order in which spans at one place are listed.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Least length of an assigned value.
LEAST_VALUE = 6

#: Characters in the sliding window.
WINDOW = 20
#: What may be a key, if it has a digit and a letter: at least a window long.
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Entropy in bits from which a window looks random: hexadecimal digits, letters of one case, all characters.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^([0-9a-z_=-]+|[0-9A-Z_=-]+)$", 3.6), (r"", 3.8))
#: Candidates that are no secrets: UUIDs, made-up keys of manuals, checksums in lock files.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|changeme|placeholder",
    r"^sha(1|256|384|512)-",
)


def _spans(text: Column, found: Column, kind: int) -> Column:
    """Where the found strings are in the text; each starts at its first
    occurrence after the string before it, as matches are leftmost."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))

    def place(state: Column, value: Column) -> Column:
        at = F.call_function("locate", value, text, state["end"] + 1) - 1
        end = at + F.length(value)
        span = F.struct(at.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(found, start, place, lambda s: s["spans"])).otherwise(start["spans"])


def _log_table() -> Column:
    """n * log2(n) for the counts 0 to WINDOW."""
    return F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(WINDOW + 1)))


def _added(counts: Column, at: Column, n: int) -> Column:
    """The counts with ``n`` added to one of them."""
    return F.concat(F.slice(counts, 1, at), F.array(F.get(counts, at) + n), F.slice(counts, at + 2, 128))


def random_part(value: Column, least: Column) -> Column:
    """(first, last): the first and last character of the windows whose entropy
    is at least ``least`` bits, counted from 0; first is -1 when there is none."""
    table = _log_table()
    none = F.lit(-1)
    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("read"), none.alias("first"), none.alias("last")
    )

    def marked(state: Column, least: Column) -> list[Column]:
        """First and last, once the window that ends at the last character read is judged."""
        random = (state["read"] >= WINDOW) & (F.lit(log2(WINDOW)) - state["total"] / WINDOW >= least - 1e-9)
        first = F.when(random & (state["first"] < 0), state["read"] - WINDOW).otherwise(state["first"])
        return [first.alias("first"), F.when(random, state["read"] - 1).otherwise(state["last"]).alias("last")]

    def step(state: Column, moved: Column, least: Column) -> Column:
        counts, entering, leaving = state["counts"], moved["entering"], moved["leaving"]
        gained = F.get(table, F.get(counts, entering) + 1) - F.get(table, F.get(counts, entering))
        lost = F.get(table, F.get(counts, leaving)) - F.get(table, F.get(counts, leaving) - 1)
        same = entering == leaving
        return F.struct(
            F.when(same, counts).when(leaving < 0, _added(counts, entering, 1)).otherwise(_added(_added(counts, entering, 1), leaving, -1)).alias("counts"),
            F.when(same, state["total"]).otherwise(state["total"] + gained - F.when(leaving < 0, 0.0).otherwise(lost)).alias("total"),
            (state["read"] + 1).alias("read"),
            *marked(state, least),
        )

    def scan(known: Column) -> Column:
        left = F.concat(F.array_repeat(none, WINDOW), F.slice(known["codes"], 1, F.greatest(F.size(known["codes"]) - WINDOW, F.lit(0))))
        moves = F.zip_with(known["codes"], left, lambda a, b: F.struct(a.alias("entering"), b.alias("leaving")))
        return F.aggregate(moves, start, lambda state, moved: step(state, moved, known["least"]), lambda s: F.struct(*marked(s, known["least"])))

    # What all steps need is worked out once: it is the only element of an array that the scan is applied to.
    codes = F.transform(F.split(value, ""), F.ascii)
    return F.transform(F.array(F.struct(codes.alias("codes"), least.alias("least"))), scan)[0]


def _entropy_spans(text: Column) -> Column:
    harmless = F.lit(False)
    long = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))

    def allowed(span: Column) -> Column:
        result = harmless
        for pattern in ALLOWED:
            result = result | span["value"].rlike(pattern)
        return result

    def least(value: Column) -> Column:
        return F.coalesce(*(F.when(value.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES))

    def narrowed(span: Column) -> Column:
        return F.struct(span["start"], span["end"], random_part(span["value"], least(span["value"])).alias("part"))

    placed = F.filter(
        _spans(text, long, len(PATTERNS)), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & ~allowed(s)
    )
    random = F.filter(F.transform(placed, narrowed), lambda s: s["part"]["first"] >= 0)
    return F.transform(
        random,
        lambda s: F.struct(
            (s["start"] + s["part"]["first"]).alias("start"), F.lit(len(PATTERNS)).alias("kind"), (s["start"] + s["part"]["last"] + 1).alias("end")
        ),
    )


def secret_spans(text: Column) -> Column:
    """array<struct<start, kind, end>> of all secrets in a text, sorted.

    Places count characters (code points) from 0, and ``end`` is the first one
    after the secret. ``kind`` is the number of the pattern in PATTERNS, or the
    next number for a string found by its entropy. Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    found = []
    for kind, (name, pattern) in enumerate(PATTERNS.items()):
        spans = _spans(text, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), kind)
        if name == "assign":
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], PATTERNS["assign"], 2)) >= LEAST_VALUE)
        found.append(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_sort(F.concat(*found, _entropy_spans(text)))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    names = F.array(*map(F.lit, [*PATTERNS, "entropy"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, secrets): the secret spans of every row, repeated rows included."""
    return documents.select(F.col(id).alias(id), secret_spans(F.col(text)).alias("secrets"))
