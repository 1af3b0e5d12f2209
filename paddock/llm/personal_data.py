"""Find personal data with seed patterns and, from their contexts, identifiers that the patterns miss.

Seeds are e-mail addresses, IP addresses, payment cards and phone numbers that
match a strict pattern and pass its check.  Each seed, and each other string that
looks like an identifier, is an instance in a graph; its lexical patterns are the
word before it with the outline of its last characters, and that outline alone.
A pattern is trusted when enough of its instances are known and few contradict it,
by being of another kind or failing the check of its kind.  What trusted patterns
find is known from then on and supports further patterns, until nothing new is found.
All instances found are reported as well.  All of it is DataFrame work in the JVM.

Defined results for unusual rows: a missing or empty text has no spans.  Repeated
rows each get the same result.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import shuffled, stored

KINDS = ("email", "ip", "card", "phone")
MIN_TRUST = 0.8
MIN_SUPPORT = 5
FOUND_WEIGHT = 0.9

# Possessive runs and a start at the edge of a run keep long runs linear without changing the matches.
_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@"
          r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Digits inside a longer word, such as a hash in hexadecimal, are no identifier.
_CANDIDATE = r"(?<![\p{L}0-9]-?)[+(]?[0-9][0-9()\x20./-]{5,}[0-9](?![\p{L}0-9])|(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+"
_DATE = r"^\(?(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])"
_SPAN = "struct<start:int,end:int,kind:int>"


def _luhn(digits: Column) -> Column:
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((size - place) % 2 == 1, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0


def _passes(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _fits(found: Column) -> Column:
    """Kinds, as places in ``KINDS``, that a string may be although no seed pattern takes it.

    A string in the form of an IP address, card or international number that failed its check is none.
    An IP address has no other form.  A phone number may lack its country code.
    """
    size = F.length(F.regexp_replace(found, "[^0-9]", ""))
    address = found.contains("@")
    failed = found.rlike(f"^(?:{_IP}|{_PHONE})$") | (found.rlike(f"^{_CARD}$") & size.between(14, 19))
    number = ~address & ~failed
    return F.array_compact(F.array(
        F.when(address, KINDS.index("email")), F.when(number & _passes("card", found), KINDS.index("card")),
        F.when(number & size.between(7, 15) & ~found.rlike(_DATE), KINDS.index("phone"))))


def _matches(text: Column, pattern: str) -> Column:
    """array<struct<start,end,found>> of the leftmost non-overlapping matches, from the gaps between them."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.split(text, pattern, -1).alias("gap"))
    empty = F.from_json(F.lit('{"at":0,"out":[]}'), "at int, out array<struct<start:int,end:int,found:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        hit = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(pair["found"].isNull(), state["out"]).otherwise(
            F.concat(state["out"], F.array(hit))).alias("out"))
    return F.aggregate(pairs, empty, step, lambda state: state["out"])


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """array<struct<start,end,kind>> of the matches of one kind that pass its check."""
    passing = F.filter(_matches(text, pattern), lambda match: _passes(kind, match["found"]))
    spans = F.transform(passing, lambda match: F.struct(match["start"], match["end"], F.lit(KINDS.index(kind))))
    return F.when(text.rlike(pattern), spans.cast(f"array<{_SPAN}>")).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _ordered(spans: Column) -> Column:
    return F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        a["kind"] - b["kind"]))


def _seeds(text: Column) -> Column:
    """Spans of all four kinds, in order of start and then kind."""
    found = F.concat(*(_spans(text, kind, pattern) for kind, pattern in zip(KINDS, (_EMAIL, _IP, _CARD, _PHONE))))
    return _ordered(found)


def _outline(found: Column) -> Column:
    shape = F.regexp_replace(F.regexp_replace(found, "[0-9]", "9"), "[A-Za-z]+", "a")
    return F.substring(shape, -8, 8)


def _discovered(edges: DataFrame) -> DataFrame:
    """(instance, as_kind) of the strings that trusted patterns vouch for.

    ``edges`` has one row per instance and pattern, with ``kind`` of a seed, else null, and the kinds it ``fits``.
    Instances found once stay found, so the rounds end when a round finds no more.
    """
    found = None
    while True:
        known = edges.withColumn("as_kind", F.lit(None).cast("int")) if found is None else edges.join(found, "instance", "left")
        known = known.withColumn("taken", F.coalesce("kind", "as_kind")).withColumn(
            "weight", F.when(F.col("kind").isNotNull(), 1.0).otherwise(FOUND_WEIGHT))
        # Per kind: instances known to be of it, their weight, and unknown ones that may be of it.
        tally = known.groupBy("pattern").agg(F.count("*").alias("total"), F.array(*(F.struct(
            F.count_if(F.col("taken") == k).alias("support"), F.lit(k).alias("kind"),
            F.coalesce(F.sum(F.when(F.col("taken") == k, F.col("weight"))), F.lit(0.0)).alias("weight"),
            F.count_if(F.col("taken").isNull() & F.array_contains("fits", k)).alias("open")) for k in range(len(KINDS)))).alias("kinds"))
        best = tally.select("pattern", "total", F.array_max("kinds").alias("best")).select("pattern", "total", "best.*")
        # An outline without its context also fits dates and amounts, so there unknown strings count against it.
        excused = F.when(F.col("pattern").startswith("* "), 0).otherwise(F.col("open"))
        trusted = stored(best.where(F.col("support") >= MIN_SUPPORT).select(
            "pattern", F.col("kind").alias("new_kind"), (F.col("weight") / (F.col("total") - excused + 1)).alias("trust")).where(
            F.col("trust") >= MIN_TRUST))
        more = stored(known.where("taken is null").join(trusted, "pattern").where(
            F.array_contains("fits", F.col("new_kind"))).groupBy("instance").agg(
            F.max_by("new_kind", F.struct("trust", "pattern")).alias("as_kind")))
        found, last = more if found is None else found.unionByName(more), more.isEmpty()
        if last:
            return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, seeds, spans) for documents with any: arrays of (start, end, kind); kind indexes ``KINDS``.

    ``spans`` holds every seed and all that the trusted patterns find; additions never overlap a seed.
    """
    text = F.col("text")
    scanned = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(text.rlike("[0-9@]"))
    looks = F.when(text.rlike(_CANDIDATE), F.transform(_matches(text, _CANDIDATE), lambda m: F.struct(
        m["start"], m["end"], m["found"], F.lower(F.regexp_extract(F.substring(
            text, F.greatest(m["start"] - 39, F.lit(1)), F.least(m["start"], F.lit(40))), r"(\S+)\s*$", 1)).alias("before"))))
    hits = stored(scanned.select("id", _seeds(text).alias("seeds"), looks.alias("looks")).where(
        (F.size("seeds") > 0) | (F.size("looks") > 0)).distinct(), "identifiers")

    each = hits.select("id", "seeds", F.explode("looks").alias("look")).select(
        "id", "look", F.filter("seeds", lambda s: (s["start"] < F.col("look.end")) & (
            s["end"] > F.col("look.start"))).alias("under")).select(
        "id", "look.start", "look.end", "look.before", F.col("look.found").alias("instance"),
        F.when(F.size("under") == 1, F.col("under")[0]["kind"]).alias("kind"), F.size("under").alias("seeds_under"))
    outline = _outline(F.col("instance"))
    edges = each.where("seeds_under < 2").select("instance", "kind", F.explode(F.array(
        F.concat_ws(" ", "before", outline), F.concat(F.lit("* "), outline))).alias("pattern")).groupBy(
        "instance", "pattern").agg(F.max("kind").alias("kind"))
    found = _discovered(stored(edges.withColumn("fits", F.when(F.col("kind").isNull(), _fits(F.col("instance"))))))
    added = each.where("seeds_under = 0").join(found, "instance").groupBy("id").agg(
        F.collect_list(F.struct("start", "end", F.col("as_kind").alias("kind")).cast(_SPAN)).alias("added"))
    return hits.join(added, "id", "left").select(F.col("id").alias(id_col), "seeds", F.when(
        F.col("added").isNull(), F.col("seeds")).otherwise(_ordered(F.concat("seeds", "added"))).alias("spans"))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    text, spans = F.col(text_col), F.col("_spans")
    marks = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    start = F.from_json(F.lit('{"at":0,"out":[]}'), "at int, out array<string>")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] < state["at"], state["out"]).otherwise(F.concat(
                state["out"], F.array(gap, F.element_at(marks, span["kind"] + 1)))).alias("out"))
    clean = F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    joined = shuffled(docs).join(found.select(F.col(id_col), F.col("spans").alias("_spans")), id_col, "left")
    return joined.withColumn(text_col, F.when(F.size("_spans") > 0, clean).otherwise(text)).select(docs.columns)
