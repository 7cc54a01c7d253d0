"""Find personal data in texts: patterns propose spans, checks confirm them, and the
words around a span adjust its score.

Every kind is matched from left to right without overlaps. Card numbers must pass
the Luhn check and account numbers the mod-97 check; a match that fails its check
is dropped and not tried again in part. Kinds whose form alone says little (a
national identity number, a password) count only if a fitting word stands near. Besides
personal data, secrets are found: private keys, and access keys and tokens by the marks
that their issuers give them. All steps are DataFrame expressions.

Odd input: a null text is empty and has no spans; equal rows give equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count. A span of the same
#: kind that has context counts as such itself, so a heading serves a whole list.
CONTEXT_CHARS = 40
#: The shortest match of any kind has more characters.
NEAR_CHARS = 4
#: Farther than any place in a text is from context.
FAR = 1 << 30
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5

#: Matches that are handled as one piece of a text's list of matches.
PIECE = 128
STATES = "array<struct<start:int,end:int,valid:boolean,fits:boolean,fit:int>>"
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _account(found: Column) -> Column:
    """Whether an IBAN, its first four characters moved to the end and its letters
    read as 10 to 35, leaves 1 when divided by 97."""
    bare = F.translate(found, " ", "")
    chars = F.split(F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4)), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0), lambda r, c: (
        r * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return F.length(bare).between(15, 34) & (rest == 1)


class Kind(NamedTuple):
    name: str
    #: A text without this has no match; cheaper than the pattern.
    needs: str
    #: Possessive loops: nothing behind them could make them give characters back.
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    score: float


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
EMAIL_CHARS = "[A-Za-z0-9._%+-]"

KINDS = [
    # A match begins where a run of its characters does, or where the last match ended.
    Kind("email", "@", rf"(?:\G|(?<!{EMAIL_CHARS})){EMAIL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), "mail|contact|write|address", 0.9),
    Kind("ip", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda found: F.regexp_like(found, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
         r"\bip\b|address|host|server", 0.6),
    Kind("card", "[0-9](?:[ -]?[0-9]){15}", "[0-9](?:[ -]?[0-9])++", _card,
         "card|visa|credit|payment", 0.8),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda found: F.length(_digits(found)).between(8, 15), "phone|call|tel|mobile|fax", 0.6),
]

ADDED_KINDS = [
    Kind("iban", "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
         r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account,
         "iban|account|bank", 0.8),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda found: ~F.regexp_like(found, F.lit("^(?:000|666|9..)|-00-|-0000$")),
         "ssn|social security", 0.3),
    Kind("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "-----BEGIN (?:[A-Z]++ )*?PRIVATE KEY(?: BLOCK)?-----"
         "(?:[^-]*+-----END (?:[A-Z]++ )*?PRIVATE KEY(?: BLOCK)?-----)?", lambda found: F.lit(True), "key|secret", 0.9),
    Kind("access_key", "AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-", r"(?<![A-Za-z0-9_-])(?:"
         "A[KS]IA[A-Z0-9]{16}|AIza[A-Za-z0-9_-]{35}|gh[opsur]_[A-Za-z0-9]{36,}+|github_pat_[A-Za-z0-9_]{22,}+|"
         "glpat-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|sk_live_[A-Za-z0-9]{16,}+|sk-[A-Za-z0-9_-]{20,}+)"
         "(?![A-Za-z0-9_-])", lambda found: F.regexp_like(found, F.lit("[0-9]")), "key|token|secret", 0.8),
    # Long runs of letters and digits that name themselves a secret, as in settings.
    Kind("secret", "(?i)passw|secret|token|api.?key", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{16,}+={0,2}+", lambda found: (
        F.regexp_like(found, F.lit("[0-9]")) & F.regexp_like(found, F.lit("[A-Za-z]"))),
        r"(?:passw(?:or)?d|secret|token|api[_ -]?key)[\"']?\s*[:=]", 0.3),
]


def _around(found: Column, parts: Column, i: Column) -> tuple[Column, Column]:
    """The CONTEXT_CHARS characters before and after match ``i`` (from 0), other matches
    included, pieced together from its nearest neighbours."""
    # A match and what parts it from the next have NEAR_CHARS characters at least.
    near = CONTEXT_CHARS // NEAR_CHARS + 1
    first = F.greatest(i - near, F.lit(0))
    join = lambda pairs: F.array_join(F.flatten(pairs), "")
    before = F.concat(join(F.zip_with(
        F.slice(parts, first + 1, i - first), F.slice(found, first + 1, i - first),
        lambda part, match: F.array(F.right(part, F.lit(CONTEXT_CHARS)), F.right(match, F.lit(CONTEXT_CHARS))))),
        F.right(F.get(parts, i), F.lit(CONTEXT_CHARS)))
    # The last part has no match behind it.
    after = join(F.zip_with(
        F.slice(parts, i + 2, near), F.slice(found, i + 2, near),
        lambda part, match: F.array(F.left(part, F.lit(CONTEXT_CHARS)),
                                    F.coalesce(F.left(match, F.lit(CONTEXT_CHARS)), F.lit("")))))
    return F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))


def _pieces(items: Column) -> Column:
    """``items`` cut into arrays of up to PIECE. Growing an array copies it, so states are
    gathered for a piece at a time."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PIECE).cast("int")),
                       lambda i: F.slice(items, i * PIECE + 1, F.lit(PIECE)))


def _states(pieces: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after every item of ``pieces``, from the one before it and the item."""
    last = lambda states: F.element_at(states, -1)
    begins = F.aggregate(pieces, F.array(first).cast(STATES), lambda states, piece: F.concat(
        states, F.array(F.aggregate(piece, last(states), step))))
    # There is one beginning more than pieces; it has no items.
    return F.flatten(F.zip_with(pieces, begins, lambda piece, begin: F.coalesce(F.slice(F.aggregate(
        piece, F.array(begin), lambda states, item: F.concat(states, F.array(step(last(states), item)))),
        2, PIECE), F.array().cast(STATES))))


def _state(start: Column, end: Column, valid: Column, fits: Column, fit: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), valid.alias("valid"), fits.alias("fits"), fit.alias("fit"))


def _looks(kind: Kind, found: Column, parts: Column) -> Column:
    """In pieces, for each match: its distance from the one before, its size, whether it
    passes its check and whether context words stand near."""
    def look(match: Column, i: Column) -> Column:
        fits = [F.regexp_like(side, F.lit(f"(?i){kind.context}")) for side in _around(found, parts, i)]
        return F.struct(F.length(F.get(parts, i)).alias("skip"), F.length(match).alias("size"),
                        kind.valid(match).alias("valid"), (fits[0] | fits[1]).alias("fits"))
    return F.transform(found, look)


def _ahead(looks: Column) -> Column:
    """The confirmed spans, last one first. ``fit`` is the end of the last span with context."""
    def step(before: Column, match: Column) -> Column:
        start = before["end"] + match["skip"]
        end = start + match["size"]
        fits = match["valid"] & (match["fits"] | (start - before["fit"] <= CONTEXT_CHARS))
        return _state(start, end, match["valid"], fits, F.when(fits, end).otherwise(before["fit"]))
    zero = _state(F.lit(0), F.lit(0), F.lit(False), F.lit(False), F.lit(-FAR))
    return F.reverse(F.filter(_states(looks, zero, step), lambda state: state["valid"]))


def _scored(kind: Kind, spans: Column) -> Column:
    """The spans of enough score, from those of ``_ahead``; context may also follow a list."""
    def step(behind: Column, span: Column) -> Column:
        fits = span["fits"] | (behind["fit"] - span["end"] <= CONTEXT_CHARS)
        return _state(span["start"], span["end"], span["valid"], fits,
                      F.when(fits, span["start"]).otherwise(behind["fit"]))
    zero = _state(F.lit(0), F.lit(0), F.lit(False), F.lit(False), F.lit(FAR))
    scored = F.transform(F.reverse(_states(spans, zero, step)), lambda span: F.struct(
        F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.least(
            F.lit(1.0), F.lit(kind.score) + F.when(span["fits"], CONTEXT_BONUS).otherwise(0.0)).alias("score")))
    return F.filter(scored, lambda span: span["score"] >= MIN_SCORE)


def find_personal_data(documents: DataFrame, kinds: list[Kind] | None = None) -> DataFrame:
    """Per document: doc_id and, for each kind, an array ``<kind>`` of its spans (kind,
    start and end in code points, end exclusive, and a score from 0 to 1)."""
    kinds = KINDS + ADDED_KINDS if kinds is None else kinds
    text = F.col("text")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # In steps, so that each pattern runs once over a text.
    rows = rows.select("doc_id", "text", *[
        F.when(F.regexp_like(text, F.lit(k.needs)), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
        .alias(f"{k.name}_found") for k in kinds])
    rows = rows.select("doc_id", "text", *[f"{k.name}_found" for k in kinds], *[
        F.when(F.size(f"{k.name}_found") > 0, F.split(text, k.pattern, -1)).alias(f"{k.name}_parts")
        for k in kinds])
    steps = [lambda k: _looks(k, F.col(f"{k.name}_found"), F.col(f"{k.name}_parts")),
             lambda k: _pieces(F.col(k.name)), lambda k: _ahead(F.col(k.name)),
             lambda k: _pieces(F.col(k.name)), lambda k: _scored(k, F.col(k.name))]
    rows = rows.select("doc_id", *[F.when(F.size(f"{k.name}_found") > 0, steps[0](k)).alias(k.name) for k in kinds])
    for step in steps[1:]:
        rows = rows.select("doc_id", *[F.when(F.size(k.name) > 0, step(k)).alias(k.name) for k in kinds])
    return rows.select("doc_id", *[F.coalesce(k.name, F.array().cast(SPANS)).alias(k.name) for k in kinds])


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per basic kind, a hash of the basic spans, and all spans as text
    (``kind:start:end``, comma-joined)."""
    listed = lambda kinds: F.array_join(F.transform(F.concat(*[F.col(k.name) for k in kinds]), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in KINDS],
        F.sha2(listed(KINDS), 256).alias("base_sha256"), listed(KINDS + ADDED_KINDS).alias("spans"))
