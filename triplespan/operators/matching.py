"""Dictionary build and multi-pattern matching of labels in sentences.

The classic way to find thousands of names in text is one automaton per task over an
in-memory dictionary.  Here the dictionary is a DataFrame and matching is an equi-join:
every sentence is cut into its short token windows, each window is looked up by its
lower-cased text, and longer names are found by joining on their first ``max_window``
tokens and checking the rest.  Both sides are shuffled on the lookup key, so neither the
dictionary nor the text has to fit in one task, and frequent windows (``the``) are split by
adaptive skew handling.  Overlaps are then resolved per sentence with a sort and a fold over
that sentence's candidates only, bounded by the sentence length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplespan.functions.text import cut_at_comma, label_tokens, pattern_key, sentences, tokens
from triplespan.operators.marking import mark_block

NODE_COLUMNS = ["node", "node_kind", "lang", "datatype"]

# Names up to this many tokens are found by a direct window lookup; longer names by their
# first MAX_WINDOW tokens and a check of the rest.
MAX_WINDOW = 4

# Names are marked in blocks of at most 2 ** BLOCK_BITS neighbouring sentences.
BLOCK_BITS = 15


def _scope(df: DataFrame) -> list[str]:
    return ["scope"] if "scope" in df.columns else []


def node_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in NODE_COLUMNS])


def label_cloud(rows: DataFrame, labels: DataFrame, subjects: DataFrame, literals: bool = True) -> DataFrame:
    """Dictionary entries: every object of ``rows`` and every subject, with its name.

    ``rows``: the subjects' statements without picked label and abstract (scope, subj, pred,
    obj, obj_kind, lang, datatype).  ``labels``: picked labels (scope, node, label).
    ``subjects``: (scope, subj) of the subjects themselves.  IRI and blank-node entries are
    named by their picked label (entries without one are dropped); literal entries by their
    lower-cased value, or left out when ``literals`` is false.
    """
    keys = _scope(rows)
    objects = rows.select(
        *keys,
        F.col("obj").alias("node"),
        F.col("obj_kind").alias("node_kind"),
        "lang",
        "datatype",
    ).distinct()
    lkeys = _scope(labels)
    lab = labels.select(*lkeys, "node", "label")
    resources = objects.filter(F.col("node_kind") != "literal").join(lab, [*lkeys, "node"], "inner")
    subs = (
        subjects.select(*keys, F.col("subj").alias("node"))
        .distinct()
        .join(lab, [*lkeys, "node"], "inner")
        .select(
            *keys,
            "node",
            F.when(F.col("node").startswith("_:"), "bnode").otherwise("iri").alias("node_kind"),
            F.lit(None).cast("string").alias("lang"),
            F.lit(None).cast("string").alias("datatype"),
            "label",
        )
    )
    out = resources.unionByName(subs)
    if literals:
        lits = objects.filter(F.col("node_kind") == "literal").withColumn("label", F.lower("node"))
        out = out.unionByName(lits)
    return out.select(*keys, *NODE_COLUMNS, "label").distinct()


def label_patterns(labels: DataFrame, label_col: str = "label", keep_empty: bool = False) -> DataFrame:
    """Add ``pattern`` (token array), ``n`` and ``key``; rows with an empty pattern (key
    ``''``) are dropped unless ``keep_empty``.

    The label's tokens are projected as a column of their own first, so the tokenizer runs
    once per label however often the pattern refers to them.
    """
    out = (
        labels.withColumn("_label_tokens", label_tokens(label_col))
        .withColumn("pattern", cut_at_comma("_label_tokens"))
        .drop("_label_tokens")
        .withColumn("n", F.size("pattern"))
        .withColumn("key", pattern_key("pattern"))
    )
    return out if keep_empty else out.filter(F.col("n") > 0)


def gazetteer(cloud: DataFrame) -> DataFrame:
    """One row per (scope, key): the winning node (smallest node, kind, lang, datatype,
    nulls first) and its pattern.

    Empty patterns are removed after the aggregation: a filter on the pattern before it
    would be pushed down to the label scans and re-run the tokenizer there."""
    keys = _scope(cloud)
    best = F.min(F.struct(*NODE_COLUMNS, "n", "pattern")).alias("w")
    return (
        label_patterns(cloud, keep_empty=True)
        .groupBy(*keys, "key")
        .agg(best)
        .filter(F.col("w.n") > 0)
        .select(*keys, "key", "w.n", *[F.col("w." + c).alias(c) for c in NODE_COLUMNS], "w.pattern")
    )


def sentence_words(articles: DataFrame, text_col: str = "text") -> DataFrame:
    """Sentences of words by locale word-break rules, punctuation dropped: the other splitter."""
    found = F.posexplode(F.sentences(text_col, F.lit("en"), F.lit("US"))).alias("pos", "tokens")
    return articles.select(*_scope(articles), "subj", found).select(
        *_scope(articles), "subj", (F.col("pos") + 1).alias("sent_id"), "tokens"
    )


def sentence_table(articles: DataFrame, text_col: str = "text") -> DataFrame:
    """(scope, subj, sent_id, tokens): numbered sentences of each article, from 1."""
    keys = _scope(articles)
    return articles.select(*keys, "subj", F.posexplode(sentences(text_col)).alias("pos", "sentence")).select(
        *keys, "subj", (F.col("pos") + 1).alias("sent_id"), tokens("sentence").alias("tokens")
    )


def _windows(sents: DataFrame, max_window: int, sentence_key: list[str], shortest: int = 1) -> DataFrame:
    """Every token window of shortest..max_window tokens: (scope, *sentence_key, st, wkey).

    Tokens are lower-cased once; joined by blanks they equal the lower-cased text that dictionary
    keys are built from.  Windows that would pass the end of the sentence are null."""
    keys = [*_scope(sents), *sentence_key]
    base = sents.select(*keys, F.transform("tokens", F.lower).alias("tokens"))
    starts = base.select(*keys, "tokens", F.posexplode("tokens").alias("_pos", "_first"))
    parts = ["_first"]
    windows = [F.col("_first")]
    for n in range(1, max_window):
        parts += [F.lit(" "), F.get("tokens", F.col("_pos") + n)]
        windows.append(F.concat(*parts))
    return starts.select(*keys, (F.col("_pos") + 1).alias("st"), F.explode(F.array(*windows[shortest - 1 :])).alias("wkey")).filter(
        "wkey is not null"
    )


def may_be_among(names: DataFrame) -> F.Column:
    """True where the columns of ``names`` equal one of its rows, and in few other places.

    The test reads a bitmap with 64 bits or more per name and at most 8 MB, however many names
    there are, so most windows that are no names are dropped where they arise, not after a
    shuffle.  A join must follow."""
    words = min(1 << names.count().bit_length(), 1 << 20)
    place = F.pmod(F.xxhash64(*names.columns), F.lit(64 * words))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    filled = names.groupBy(word.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    every = names.sparkSession.range(words).join(filled, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    bitmap = every.agg(F.array_sort(F.collect_list(F.struct("id", "bits")))["bits"])
    return F.getbit(bitmap.scalar()[word], bit) == 1


def with_sentence_ids(sents: DataFrame) -> DataFrame:
    """Add ``sid``, a 64-bit id unique per sentence row.

    Matching then shuffles up to ``max_window`` rows per token keyed by this id instead of
    the subject IRI and sentence number.  The id is only stable once the table is written:
    add it right before writing a stage, never to a table that is recomputed."""
    return sents.withColumn("sid", F.monotonically_increasing_id())


def _sentence(df: DataFrame) -> list[str]:
    """The columns that tell sentences apart."""
    return ["sid"] if "sid" in df.columns else ["subj", "sent_id"]


def with_tokens(places: DataFrame, sents: DataFrame, on: list[str], keep: list[str] | tuple = ()) -> DataFrame:
    """``places`` with the tokens of their sentence.  Sentences are shuffled as text, a fraction of
    the size of their tokens; no token holds a blank."""
    texts = sents.select(*on, *[c for c in keep if c not in on], F.array_join("tokens", " ").alias("_text"))
    return places.join(texts, on).withColumn("tokens", F.split("_text", " ", -1)).drop("_text")


def find_names(
    sents: DataFrame, gaz: DataFrame, max_window: int = MAX_WINDOW, stage=None, long_only: bool = False
) -> DataFrame:
    """Every place whose lower-cased tokens equal a dictionary key, overlaps included:
    (sentence, st, en, key), with ``scope`` where there is no ``sid``.

    A place carries the short key, not the node that owns it: a node can be a whole article that
    begins with a frequent word, and would be copied to each place of that word.  When ``sents``
    has ``sid`` (``with_sentence_ids``), that id alone stands for the sentence.  ``described``
    adds the rest.  ``stage(name, df)``, when given, materialises the window hits so the windows
    are generated once for both the direct and the long-name branch.

    Names longer than ``max_window`` tokens meet the windows by their distinct beginnings and
    lengths, then the names themselves by their full text, so many names with one beginning
    ("List of cities in ...") cost one row per length and mention, not one per name.  With
    ``long_only`` no others are looked for, which takes one window per token."""
    keys, sentence = _scope(sents), _sentence(sents)
    long_names = gaz.filter(F.col("n") > max_window)
    beginning = F.lower(F.array_join(F.slice("pattern", 1, max_window), " "))
    lookup = long_names.select(*keys, beginning.alias("wkey"), "n").distinct()
    if not long_only:
        short = gaz.filter(F.col("n") <= max_window).select(*keys, F.col("key").alias("wkey"), "n")
        lookup = short.unionByName(lookup)
    windows = _windows(sents, max_window, sentence, max_window if long_only else 1)
    windows = windows.filter(may_be_among(lookup.select(*keys, "wkey")))
    # ``sid`` tells the scope too, so places need not carry it.
    own = sentence if sentence == ["sid"] else [*keys, *sentence]
    hits = windows.join(lookup, [*keys, "wkey"], "inner").select(*own, "st", "wkey", "n")
    if stage is not None:
        hits = stage("window_hits", hits)
    place = [*own, "st", (F.col("st") + F.col("n") - 1).alias("en")]
    long_hits = hits.filter(F.col("n") > max_window).drop("wkey")
    if stage is not None:
        sents = sents.filter(may_be_among(long_hits.select(*own)))
    checked = (
        with_tokens(long_hits, sents, own, keys)
        .filter(F.col("st") + F.col("n") - 1 <= F.size("tokens"))
        .withColumn("key", F.lower(F.array_join(F.slice("tokens", F.col("st"), F.col("n")), " ")))
        .join(long_names.select(*keys, "key", "n"), [*keys, "key", "n"], "left_semi")
    )
    direct = hits.filter(F.col("n") <= max_window).select(*place, F.col("wkey").alias("key"))
    return direct.unionByName(checked.select(*place, "key"))


def names_by_block(sents: DataFrame, gaz: DataFrame, max_window: int = MAX_WINDOW, stage=None) -> DataFrame:
    """The names of the dictionary that each block of sentences holds.

    (block, scope, key, sid, st, en): a name of up to ``max_window`` tokens comes once per block,
    however often it stands there, and without a place; a longer one comes with each place."""
    block = F.shiftright("sid", BLOCK_BITS).alias("block")
    short = gaz.filter(F.col("n") <= max_window).select("scope", F.col("key").alias("wkey"))
    windows = _windows(sents.withColumn("block", block), max_window, ["block"]).drop("st")
    found = windows.filter(may_be_among(short)).distinct().join(short, ["scope", "wkey"], "left_semi")
    no_place = [F.lit(None).cast(t).alias(c) for c, t in (("sid", "long"), ("st", "int"), ("en", "int"))]
    long_names = find_names(sents, gaz, max_window, stage, long_only=True)
    return found.select("block", "scope", F.col("wkey").alias("key"), *no_place).unionByName(
        long_names.select(block, F.lit("").alias("scope"), "key", "sid", "st", "en")
    )


def mark_names(sents: DataFrame, gaz: DataFrame, max_window: int = MAX_WINDOW, stage=None) -> DataFrame:
    """Every place whose lower-cased tokens equal a dictionary key, overlaps included: (scope, subj,
    sent_id, st, en, key, kept).  ``kept`` tells the places that ``resolve_overlaps`` keeps.

    The places of ``find_names``, for written sentences with ``scope`` and ``sid``.  Frequent words
    are names too, and a large corpus has far more places than names.  So not the places are
    shuffled but the distinct names of each block of sentences, which then meet the block's texts."""
    block = F.shiftright("sid", BLOCK_BITS).alias("block")
    texts = sents.select(block, "scope", "sid", "subj", "sent_id", F.lower(F.array_join("tokens", " ")).alias("text"))
    schema = T.StructType([texts.schema[c] for c in ("scope", "subj", "sent_id")])
    schema = schema.add("st", "integer").add("en", "integer").add("key", "string").add("kept", "boolean")
    names = names_by_block(sents, gaz, max_window, stage)
    # Columns of their own, as both sides stem from the sentences.
    names = names.toDF(*names.columns)
    return texts.groupBy("block").cogroup(names.groupBy("block")).applyInArrow(mark_block, schema)


def in_texts(places: DataFrame, sents: DataFrame) -> DataFrame:
    """``places`` with the subject and number of their sentence in place of ``sid``."""
    if "sid" not in places.columns:
        return places
    found = places.join(sents.select(*_scope(sents), "sid", "subj", "sent_id"), "sid")
    return found.select(*_scope(sents), "subj", "sent_id", *[c for c in places.columns if c != "sid"])


def described(places: DataFrame, sents: DataFrame, gaz: DataFrame) -> DataFrame:
    """The ``places`` of ``find_names`` with the node that owns each name."""
    keys = _scope(sents)
    found = in_texts(places, sents).join(gaz.select(*keys, "key", *NODE_COLUMNS), [*keys, "key"])
    return found.select(*keys, "subj", "sent_id", "st", "en", *NODE_COLUMNS)


def match_candidates(sents: DataFrame, gaz: DataFrame, max_window: int = MAX_WINDOW, stage=None) -> DataFrame:
    """Every (sentence, st, en) whose lower-cased tokens equal a dictionary key, overlaps
    included, with the key's winning node (see ``find_names``)."""
    return described(find_names(sents, gaz, max_window, stage), sents, gaz)


def overlap_components(cands: DataFrame) -> DataFrame:
    """Add ``comp``: the number of the candidate's overlap component within its sentence.

    A component is a maximal run of candidates linked by shared tokens.  In order of start,
    a candidate opens a new component when it starts after every earlier candidate ended;
    the component number is the running count of such openings.  Both are running window
    aggregates over the sentence, which Spark streams in start order (spilling when a
    sentence is huge) instead of gathering the sentence into one array."""
    order = Window.partitionBy(*_scope(cands), *_sentence(cands)).orderBy("st", "en")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.coalesce(F.max("en").over(before) < F.col("st"), F.lit(True))
    return cands.withColumn("_opens", opens.cast("int")).withColumn(
        "comp", F.sum("_opens").over(upto)
    ).drop("_opens")


def resolve_overlaps(cands: DataFrame) -> DataFrame:
    """Per sentence, keep candidates longest first, then leftmost, then smallest node, each
    only when it shares no token with one kept before.

    Whether a candidate is kept depends only on candidates it overlaps, directly or through
    a chain, so the greedy choice is made per overlap component: the same result as over
    the whole sentence, with groups bounded by a run of overlapping names rather than by
    the sentence length.  The grouping keys extend the window's partitioning keys, so no
    extra shuffle is planned.  Candidates come with their nodes or with their ``key`` alone."""
    keys = [*_scope(cands), *_sentence(cands)]
    named = NODE_COLUMNS if "node" in cands.columns else ["key"]
    item = F.struct(
        (F.col("st") - F.col("en") - 1).alias("nlen"),
        F.col("st").alias("st"),
        *[F.col(c).alias(c) for c in named],
        F.col("en").alias("en"),
    )
    grouped = (
        overlap_components(cands)
        .groupBy(*keys, "comp")
        .agg(F.array_sort(F.collect_list(item)).alias("c"))
    )
    kept = F.aggregate(
        "c",
        F.slice("c", 1, 0),
        lambda acc, x: F.when(
            F.exists(acc, lambda y: (y["st"] <= x["en"]) & (x["st"] <= y["en"])), acc
        ).otherwise(F.concat(acc, F.array(x))),
    )
    return grouped.select(*keys, F.explode(kept).alias("k")).select(
        *keys, "k.st", "k.en", *[F.col("k." + c).alias(c) for c in named]
    )


def related_names(meaningful: DataFrame, cloud: DataFrame, gaz: DataFrame) -> DataFrame:
    """(scope, subj, key, node columns, relations, wins): the names of the nodes that each subject
    relates to.  ``wins`` tells whether the dictionary gives the name to that node."""
    keys = _scope(cloud)
    node = F.struct(*[F.col(o).alias(n) for o, n in zip(("obj", "obj_kind", "lang", "datatype"), NODE_COLUMNS)])
    names = label_patterns(cloud.select(*keys, *NODE_COLUMNS, "label").distinct()).select(*keys, "key", node_struct().alias("nd"))
    owners = gaz.select(*keys, "key", node_struct().alias("owner"))
    return (
        meaningful.select(*keys, "subj", node.alias("nd"), "relations")
        .join(names.distinct(), [*keys, "nd"])
        .join(owners, [*keys, "key"])
        .select(*keys, "subj", "key", "nd.*", "relations", (F.col("nd") == F.col("owner")).alias("wins"))
    )


def mark_related(sents: DataFrame, related: DataFrame) -> DataFrame:
    """Add ``related``: whether the sentence has a name of a node that its subject relates to.
    Other sentences hold no relation, so relation jobs need not look for names in them."""
    names = related.groupBy("subj").agg(F.collect_set(F.concat(F.lit(" "), "key", F.lit(" "))).alias("_names"))
    text = F.concat(F.lit(" "), F.lower(F.array_join("tokens", " ")), F.lit(" "))
    found = F.exists("_names", lambda name: F.contains(F.col("_text"), name))
    marked = sents.withColumn("_text", text).join(names, "subj", "left")
    return marked.select(*sents.columns, F.coalesce(found, F.lit(False)).alias("related"))


def relation_spans(kept: DataFrame, related: DataFrame) -> DataFrame:
    """Kept places (scope, subj, sent_id, st, en, key) whose node the sentence's subject relates
    to (``related_names``), one row per relation.  The filter runs after resolution, so dropped
    spans still blocked others."""
    keys = _scope(kept)
    names = related.filter("wins")
    near = kept.filter(may_be_among(names.select(*keys, "subj", "key")))
    return near.join(names, [*keys, "subj", "key"]).select(
        *keys, "subj", "sent_id", "st", "en", *NODE_COLUMNS, F.explode("relations").alias("relation")
    )


def split_context(spans: DataFrame, sents: DataFrame) -> DataFrame:
    """Cut each sentence around its span: left (1..st-1), entity (st..en), right (en+1..)."""
    keys = _scope(spans)
    joined = with_tokens(spans, sents, [*keys, "subj", "sent_id"])
    t, st, en = F.col("tokens"), F.col("st"), F.col("en")
    return joined.select(
        "*",
        F.slice(t, F.lit(1), st - 1).alias("left"),
        F.slice(t, st, en - st + 1).alias("entity_tokens"),
        F.when(en < F.size(t), F.slice(t, en + 1, F.size(t) - en)).otherwise(F.slice(t, 1, 0)).alias("right"),
    ).drop("tokens")


def relation_rows(ctx: DataFrame, relation_col: str = "relation") -> DataFrame:
    """The five text columns of the export: contexts joined by single blanks."""
    return ctx.select(
        F.array_join("left", " ").alias("leftcsv"),
        F.array_join("entity_tokens", " ").alias("entity"),
        F.array_join("right", " ").alias("rightcsv"),
        F.col(relation_col).alias("relation"),
        F.col("subj").alias("subject"),
    )
