"""Fuzzy removal of repeated lines, in DataFrame operations alone.

Lines are normalised to their words in lower case, without digits and punctuation,
so lines that differ in a date or a price are equal. Other variants are found by a
SimHash in blocks, in which every word votes together with the one after it. Where one
word may change, one block covers the first half of the line and one the last, and the
change spares one of them. For ``e`` changed words there are ``3 e + 1`` blocks, and the
hash of a word picks its block. A changed word touches three blocks at most, those of the
old, the new and the preceding word. So two lines within the limit have one block in
common, and unrelated lines rarely do, as they would have to share several neighbouring
words, not just frequent ones. Lines with a common block are compared with the
smallest of them, and those that stay apart from it with all others. The edit distance
of the word sequences decides. Of each connected group of lines one occurrence stays,
the first by document id and line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlens.llm.components import components
from shelterlens.llm.store import keep, quoted, without
from shelterlens.session import key_filter
from shelterlens.sources.tables import read_table

#: Lines of fewer words and fewer letters, such as greetings and headings, stay wherever they are.
LEAST_WORDS, LEAST_LETTERS = 5, 30
#: One word in so many may differ between two lines of one group, and so many at most.
ONE_IN, MOST_CHANGES = 20, 20
#: From so many words on, one may differ in any case.
LEAST_CHANGED = 7
#: Lines with a common block that are compared with another one at a time.
BLOCK = 256
#: A block has seven bits, each counted in a byte of its own, in each of so many sums.
_BYTES, _SUMS = 0x01010101010101, 5
#: A character between words. Letters from a to z are tested first, as most characters are.
_GAP = r"[^a-z[\n\xC0-\x{1FFF}\x{2070}-\x{2FFF}\x{3040}-\x{10FFFF}]]"


def normal(text: Column) -> Column:
    """The words of a text in lower case, without digits and punctuation; lines stay lines."""
    # Single spaces, by far the most gaps, are no match and need no replacement.
    return F.regexp_replace(F.lower(text), f"{_GAP}(?:(?<! )|{_GAP}){_GAP}*+", " ")


def changes(n_words: Column) -> Column:
    """How many words may differ if the longer line has ``n_words``."""
    return F.when(n_words >= LEAST_CHANGED, F.greatest(F.lit(1), F.least(F.floor(n_words / ONE_IN), F.lit(MOST_CHANGES)))).otherwise(0).cast("int")


def mark_lines(docs: DataFrame) -> DataFrame:
    """(id, doc, at, line, words) for every long enough line of ``docs`` (id, doc, text).

    ``line`` is the hash of its words. Lines too short for a changed word have null ``words``.
    """
    lines = (docs.select("id", "doc", F.posexplode(F.split(normal(F.col("text")), "\n")).alias("at", "words"))
             .select("id", "doc", "at", F.trim("words").alias("words"))
             .where((F.length("words") >= LEAST_LETTERS) | F.col("words").rlike(f"^([^ ]+ ){{{LEAST_WORDS - 1}}}")))
    n_words = F.length("words") - F.length(F.replace("words", F.lit(" "))) + 1
    return lines.select("id", "doc", "at", F.xxhash64("words").alias("line"),
                        F.when(n_words >= LEAST_CHANGED - 1, F.col("words")).alias("words"))


def blocks(longer: Column) -> Column:
    """How the longer line of a pair is divided: into so many blocks, or if negative, by so many words at each end."""
    most = changes(longer)
    return F.when(most == 1, -F.floor((longer - 1) / 2)).when(most > 1, 3 * most + 1).cast("int")


def block_keys(marks: DataFrame) -> DataFrame:
    """(key, line): the blocks of the SimHash of every line with words.

    A line also has the blocks by which a longer one within the limit would be divided.
    """
    # Grouping by line puts all words of one into one task, so that their votes need no shuffle.
    lines = (marks.where("words is not null").groupBy("line").agg(F.first("words").alias("words"))
             .select("line", F.split("words", " ").alias("words")).withColumn("size", F.size("words")))
    size = F.col("size")
    longest = size + changes(size) + 1
    divided = F.array_distinct(F.array(blocks(size), blocks(size + 1), F.when(longest >= 2 * ONE_IN, blocks(longest))))
    words = (lines.select("*", F.explode(divided).alias("blocks")).where("blocks is not null")
             .select("*", F.posexplode("words").alias("at", "word")))
    half = F.when(F.col("at") < -F.col("blocks"), 0).when(F.col("at") >= size + F.col("blocks"), 1)
    place = F.when(F.col("blocks") < 0, half).otherwise(F.pmod(F.shiftright(F.xxhash64("word"), 40), F.col("blocks")))
    votes = (words.select("line", "blocks", place.alias("place"), F.xxhash64("word", F.get("words", F.col("at") + 1)).alias("h"))
             .where("place is not null"))
    ones = [F.try_sum(F.shiftright("h", k).bitwiseAND(F.lit(_BYTES))).alias(f"v{k}") for k in range(_SUMS)]
    counted = votes.groupBy("line", "blocks", "place").agg(F.count("*").alias("n"), *ones)
    # Adding this to every count sets its upper bit where more than half of the votes are for a one.
    lift = (127 - F.shiftright("n", 1)) * F.lit(_BYTES)
    bits = [F.when(F.col("n") < 128, (F.col(f"v{k}") + lift).bitwiseAND(F.lit(128 * _BYTES))).otherwise(F.col(f"v{k}"))
            for k in range(_SUMS)]
    return counted.select(F.xxhash64("blocks", "place", *bits).alias("key"), "line")


def spell(words: Column) -> Column:
    """One character for each word, which turns the edit distance of texts into that of word sequences.

    The words share 41,984 characters, those of two bytes from U+3400 to U+D7FF.
    """
    codes = F.transform(F.split(words, " "), lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(41984)) + 0x3400))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def parity(spelled: Column) -> Column:
    """64 bits, each telling whether an odd number of a spelled line's words fall to it.

    A changed word flips two of them at most, an added or missing one flips one.
    """
    # A shift of a long counts modulo 64.
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c))
    return F.aggregate(F.split(spelled, ""), F.lit(0).cast("long"), lambda all, c: all.bitwiseXOR(bit(c)))


def maybe_alike(one: Column, other: Column) -> Column:
    """Whether the sizes and parities of two lines leave it open that they are ``alike``."""
    most = F.greatest(one["most"], other["most"])
    return ((F.bit_count(one["parity"].bitwiseXOR(other["parity"])) <= 2 * most)
            & (F.abs(one["size"] - other["size"]) <= most))


def alike(one: Column, other: Column) -> Column:
    """Whether few enough words differ between two lines, each a struct of ``size``, ``most``, ``parity`` and ``spelled``.

    ``most`` is how many words may differ at this size. The parities rule out most pairs, the
    edit distance decides on the rest.
    """
    most = F.greatest(one["most"], other["most"])
    return maybe_alike(one, other) & (F.call_function("levenshtein", one["spelled"], other["spelled"], most) >= 0)


def first_meeting(one: Column, other: Column, key: Column) -> Column:
    """Whether ``key`` is the first block that two lines have in common, and ``one`` the line to compare with the other there.

    Long variants share many blocks, but need only one comparison. Each line is a struct with
    ``line``, ``outside`` and ``keys``, its blocks; ``one`` is outside.
    """
    return ((~other["outside"] | (one["line"] < other["line"]))
            & (F.array_min(F.array_intersect(one["keys"], other["keys"])) == key))


def links_apart(shared: DataFrame, groups: DataFrame, spelled: DataFrame) -> DataFrame:
    """Links (a, b) between lines with a common block that are in different components so far.

    ``shared`` holds (key, line, least). All lines were compared with the least, so
    one end of a link left to find lies outside the component of the least.
    """
    homes = groups.select(F.col("node").alias("least"), F.col("component").alias("home"))
    rows = (shared.where("line != least").join(groups.withColumnRenamed("node", "line"), "line", "left")
            .join(homes, "least", "left")
            .select("key", "line", F.coalesce("component", "line").alias("component"),
                    (F.coalesce("component", "line") != F.coalesce("home", "least")).alias("outside")))
    counts = (rows.groupBy("key").agg(F.count("*").alias("n"), F.count_if("outside").alias("outsiders"),
                                       F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.bit_xor(F.xxhash64("line")).alias("members"))
              .where("outsiders > 0 and low < high")
              .groupBy("n", "members").agg(F.min("key").alias("key"))  # blocks that the same lines share count once
              .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    keys = F.collect_set("key").over(Window.partitionBy("line"))
    rows = keep(rows.join(counts, "key").join(spelled, "line").withColumn("keys", keys), "line-dedup")
    block = F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int")
    member = F.struct("line", "component", "outside", "keys", "letters")
    others = rows.groupBy("key", block.alias("block")).agg(F.collect_list(member).alias("others"))
    probes = rows.where("outside").select("key", member.alias("one"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    one = F.col("one")
    found = F.filter("others", lambda x: (x["component"] != one["component"]) & maybe_alike(x["letters"], one["letters"])
                     & first_meeting(one, x, F.col("key")) & alike(x["letters"], one["letters"]))
    # The outer form, as Spark would work out the array of the plain one again to leave out empty ones.
    return (probes.join(others, ["key", "block"]).select("one.line", F.explode_outer(found).alias("other"))
            .where("other is not null").select(F.col("line").alias("a"), F.col("other.line").alias("b")))


def similar_lines(marks: DataFrame) -> DataFrame:
    """Links (a, b) that connect all different lines of which few words differ."""
    same = Window.partitionBy("key")
    shared = keep(block_keys(marks).select("key", "line", F.min("line").over(same).alias("least"), F.max("line").over(same).alias("most"))
                  .where("least < most").select("key", "line", "least"), "line-dedup")
    # Few lines have a common block, so a filter over them keeps the texts of most others out of the shuffle.
    wanted = keep(shared.groupBy("line").agg(F.count("*").alias("n_keys")), "line-dedup")
    with key_filter(marks.sparkSession, wanted.count()):
        texts = keep(marks.join(wanted.where("n_keys > 0"), "line", "left_semi")
                     .groupBy("line").agg(F.first("words").alias("words")), "line-dedup", compression="zstd")
    size = F.length("spelled")
    letters = F.struct(size.alias("size"), changes(size).alias("most"), parity(F.col("spelled")).alias("parity"), "spelled")
    spelled = keep(texts.select("line", spell(F.col("words")).alias("spelled")).select("line", letters.alias("letters")), "line-dedup")
    both = (shared.where("line != least").select("line", "least").distinct()
            .join(spelled.toDF("line", "one"), "line").join(spelled.toDF("least", "other"), "least"))
    links = keep(both.where(alike(F.col("one"), F.col("other"))).select(F.col("line").alias("a"), F.col("least").alias("b")),
                 "line-dedup")
    return links.union(links_apart(shared, components(links), spelled))


def repeated(docs: DataFrame) -> DataFrame:
    """Per document that loses lines: (doc, dropped), the positions of the lines to drop."""
    marks = keep(mark_lines(docs), "line-dedup", compression="zstd")
    groups = components(similar_lines(marks)).withColumnRenamed("node", "line")
    lines = marks.groupBy("line").agg(F.min(F.struct("id", "doc", "at")).alias("first"), F.count("*").alias("n"))
    grouped = keep(lines.join(groups, "line", "left")
                   .select("line", "first", "n", F.coalesce("component", "line").alias("group")), "line-dedup")
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    again = grouped.join(kept.drop("n"), "group").select("line", "kept")
    place = F.struct("id", "doc", "at")
    return keep(marks.join(again, "line").where(~place.eqNullSafe(F.col("kept")))
                .groupBy("doc").agg(F.collect_set("at").alias("dropped")), "line-dedup")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        count_col: str | None = None) -> DataFrame:
    """``docs`` with every repeated line but one occurrence taken out of the texts.

    Lines of under five words and 30 letters stay, and so do null and empty texts and all other
    columns. Rows equal in id and text count as one document and lose the same
    lines. ``count_col`` names a column to add, or replace, with the number of lines dropped.
    """
    doc = F.xxhash64(F.col(quoted(id_col)).cast("string"), F.lit("\n"), F.col(quoted(text_col)))
    rows = docs.select(F.col(quoted(id_col)).alias("id"), doc.alias("doc"), F.col(quoted(text_col)).alias("text"))
    gone = repeated(rows.where("text is not null")).select(F.col("doc").alias("_doc"), F.col("dropped").alias("_dropped"))
    joined = docs.join(gone, doc == F.col("_doc"), "left")
    left = F.filter(F.split(F.col(quoted(text_col)), "\n"), lambda _, at: ~F.array_contains("_dropped", at))
    text = F.when(F.col("_dropped").isNull(), F.col(quoted(text_col))).otherwise(F.array_join(left, "\n"))
    counted = [F.coalesce(F.size("_dropped"), F.lit(0)).alias(count_col)] if count_col else []
    stay = without(docs, [count_col] if count_col else []).columns
    return joined.select(*[text.alias(c) if c == text_col else F.col(quoted(c)) for c in stay], *counted)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; those of which nothing is left go too."""
    cleaned = drop_repeated_lines(docs, count_col="_lines_dropped")
    return cleaned.where("_lines_dropped = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").drop("_lines_dropped")


def cleaned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored document without its repeated lines, and how many were dropped."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count_col="n_dropped")
