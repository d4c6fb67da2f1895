"""Find credentials in texts and tell live-looking ones from copied examples.

Patterns give candidates: assignments to password-like names, access keys, long
hexadecimal numbers, and long tokens that mix letters and digits.  How common a
value is in the whole corpus separates them: a value that many owners hold is an
example copied from documentation, one that stays with an owner looks live.
Long mixed tokens are common in ordinary text, so only owner-specific ones are
reported; matches of the other patterns always are.

Everything is expressed with built-in functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import LOWER, UPPER, stored

# Sets list every character: the regular expression engine looks those up at once, but tries ranges one by one.
DIGITS, LETTERS = "0123456789", UPPER + LOWER
#: name, pattern (one group: the secret value), least length of that value; in the order used for equal starts.
KINDS = [
    ("assign", rf"""(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{LETTERS}{DIGITS}+/_.=-]+)""", 8),
    ("access", r"(AKIA[A-Z0-9]{12,})", 16),
    ("hex", rf"([{DIGITS}abcdef]{{32,}})", 32),
    ("mixed", rf"([{LETTERS}{DIGITS}+/_-]{{24,}})", 24),
]
BASE = ["assign", "access", "hex"]
#: A value held by this many owners, or by this many repositories, is a copied example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 50
CHUNK = 256


def running_totals(numbers: Column) -> Column:
    """Running sums of an array of longs, in chunks so that the work stays near-linear in its length."""
    def sums(part: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("seen"))
        return F.aggregate(part, start, lambda a, x: F.struct(
            (a["total"] + x).alias("total"), F.concat(a["seen"], F.array(a["total"] + x)).alias("seen")))["seen"]

    chunks = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size(numbers) / CHUNK) - 1, F.lit(0)).cast("int")),
                         lambda k: F.slice(numbers, k * CHUNK + 1, F.lit(CHUNK)))
    ends = sums(F.transform(chunks, lambda c: F.aggregate(c, F.lit(0).cast("bigint"), lambda a, x: a + x)))
    shift = F.concat(F.array(F.lit(0).cast("bigint")), ends)
    return F.flatten(F.transform(F.arrays_zip(chunks.alias("part"), F.slice(shift, F.lit(1), F.size(ends)).alias("shift")),
                                 lambda c: F.transform(F.arrays_zip(sums(c["part"]).alias("sum"), F.array_repeat(c["shift"], F.size(c["part"])).alias("shift")),
                                                       lambda x: x["sum"] + x["shift"])))


def searches(text: Column) -> list[Column]:
    """Per kind, all leftmost, non-overlapping matches, each with the text before it; null if a quick search finds none.

    An array of (before, match); its last entry holds what follows the last match.
    """
    assign, _, hexadecimal, mixed = [pattern for _, pattern, _ in KINDS]
    long_token = text.rlike(mixed)  # a long hexadecimal number is one, too
    likely = [text.rlike(assign.removesuffix("+)") + "{8})"), text.contains("AKIA"), long_token & text.rlike(hexadecimal), long_token]
    return [F.when(found, F.arrays_zip(F.split(text, pattern).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")))
            for found, (_, pattern, _) in zip(likely, KINDS)]


def located(found: Column, lengths: Column, kind: int) -> Column:
    """The matches of a kind that are long enough, as an array of (kind, start, end, value) in code points, end exclusive.

    ``lengths`` holds the length of each entry of ``found``; they add up to positions.
    """
    name, pattern, least = KINDS[kind]
    every = F.transform(F.arrays_zip(found.alias("found"), running_totals(lengths).alias("end")),
                        lambda m: F.struct(F.lit(kind).alias("kind"), (m["end"] - F.length(m["found"]["match"])).alias("start"),
                                           m["end"].alias("end"), F.regexp_extract(m["found"]["match"], pattern, 1).alias("value")))
    long_enough = F.filter(every, lambda m: F.length(m["value"]) >= least)
    if name == "mixed":
        long_enough = F.filter(long_enough, lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[a-z]") & m["value"].rlike("[A-Z]"))
    return F.when(found.isNotNull(), long_enough).otherwise(F.array().cast("array<struct<kind:int,start:bigint,end:bigint,value:string>>"))


def with_spans(documents: DataFrame, text: str) -> DataFrame:
    """The other columns of ``documents`` and ``spans``, the matches of all kinds in ``text``.

    Matches and their lengths are columns of their own, so that each text is searched once however often they are used.
    """
    others, kinds = [c for c in documents.columns if c != text], range(len(KINDS))
    found = documents.select(*others, *[c.alias(f"found_{k}") for k, c in enumerate(searches(F.col(text)))])
    length = lambda m: (F.length(m["before"]) + F.coalesce(F.length(m["match"]), F.lit(0))).cast("bigint")
    sized = found.select("*", *[F.transform(f"found_{k}", length).alias(f"lengths_{k}") for k in kinds])
    return sized.select(*others, F.concat(*[located(F.col(f"found_{k}"), F.col(f"lengths_{k}"), k) for k in kinds]).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.concat_ws(",", F.transform(order, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def find_secrets(documents: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id",
                 keep: tuple[str, ...] = ("doc_id",), example_owners: int = EXAMPLE_OWNERS,
                 example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """One row per document: the ``keep`` columns, ``found`` and how common its values are.

    ``found`` is an array of (kind, start, end, value, owners, repositories)
    with positions in code points; kinds are numbered as in ``KINDS``.
    ``n_live`` counts the spans whose value fewer than ``example_owners`` distinct owners
    and fewer than ``example_repositories`` distinct repositories hold, ``n_example`` the others.  A null text has no spans.
    Null owners count as one owner.  Repeated rows each get their row.
    """
    texts = documents.select(
        F.struct(*keep).alias("kept"), F.struct(F.col(owner).alias("owner")).alias("owner"),
        F.struct(F.col(repository).alias("repository")).alias("repository"), F.col(text).alias("text"))
    # Stored: the texts are searched once, and the row numbers stay as they are.
    rows = stored(with_spans(texts, "text").withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    candidates = (rows.where(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("span"))
                  .withColumn("digest", F.sha2("span.value", 256)))
    spread = (candidates.groupBy("digest", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    common = (F.col("owners") >= example_owners) | (F.col("repositories") >= example_repositories)
    judged = (candidates.join(spread, "digest")
              .where((F.col("span.kind") < len(BASE)) | ~common)
              .groupBy("row").agg(
                  F.collect_list(F.struct("span.kind", "span.start", "span.end", "span.value", "owners", "repositories")).alias("found"),
                  F.count_if(~common).alias("n_live"), F.count_if(common).alias("n_example")))
    none = F.array().cast(judged.schema["found"].dataType)
    return (rows.select("row", "kept").join(judged, "row", "left")
            .select("kept.*", F.coalesce("found", none).alias("found"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example")]))


#: Credentials as people paste them: an access key, and a quoted secret after a telling name.
PASTED = [(r"(AKIA[A-Z0-9]{12,})", 1), (r"""(?i:token|secret|password|key)["']?\x20*[=:]\x20*(["'])([A-Za-z0-9+/=_-]{16,})\1""", 2)]


def spread(documents: DataFrame, text: str = "text", owner: str = "source") -> DataFrame:
    """How many distinct owners (``sources``) and ``documents`` hold each credential, known by its SHA-256 ``fingerprint`` only.

    Values are hashed before rows travel, so none is ever written.  A null owner
    is none; a null text holds nothing; each row is a document of its own.
    """
    found = F.concat(*[F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for pattern, group in PASTED])
    held = (documents.where(F.col(text).rlike("AKIA|(?i:token|secret|password|key)"))
            .select(F.col(owner).alias("owner"), F.explode(F.array_distinct(F.transform(found, lambda v: F.sha2(v, 256)))).alias("fingerprint")))
    return (held.groupBy("fingerprint", "owner").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("fingerprint").agg(F.count("owner").alias("sources"), F.sum("n").alias("documents")))
