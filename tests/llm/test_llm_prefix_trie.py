import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from quotaflow.llm.datasets import trie_nodes
from quotaflow.llm.prefix_trie import prefix_trie, sequences

SCHEMA = "conv_id long, turn long, role string, text string"


def by_grouping(conversations):
    """The trie of dict values, each a tuple of (role, text), by listing the members of every beginning."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for turns in sorted(members, key=len, reverse=True):
        leaves[turns] = sum(leaves[child] for child in children[turns]) or 1
        own = (len(members[turns]) - 1) * len(turns[-1][1]) if turns else 0
        saved[turns] = own + sum(saved[child] for child in children[turns])
    parent = lambda turns: min(members[turns[:-1]]) if turns else None
    return sorted(
        ((len(t), min(m), parent(t), len(m), len(children[t]), leaves[t], saved[t]) for t, m in members.items()), key=str
    )


def nodes(turns, conversations=None):
    columns = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    return sorted((tuple(row) for row in prefix_trie(sequences(turns, conversations)).select(*columns).collect()), key=str)


def test_equals_grouping_by_every_beginning(spark):
    # Dialogues made up for the test: few different turns, so that many beginnings and whole dialogues repeat.
    rng = random.Random(3)
    conversations = {
        conv_id: tuple((rng.choice("ab"), "x" * rng.randrange(3)) for _ in range(rng.choice([0, 1, 3, 6, 12]))) for conv_id in range(400)
    }
    conversations |= {conv_id: (("a", "hello"), ("b", "hé"), ("a", "x")) for conv_id in range(400, 600)}
    rows = [(conv_id, turn, *said) for conv_id, turns in conversations.items() for turn, said in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that intervals span partitions
    try:
        assert nodes(spark.createDataFrame(rows, SCHEMA), ids) == by_grouping(conversations)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_odd_rows(spark):
    # Turns made up for the test.
    rows = [(1, 2, "b", "later"), (1, None, None, None), (1, 0, "a", "z"), (1, 0, "a", "y"), (2, 5, "", ""), (2, 6, "a", "y"), (2, 6, "a", "y"), (None, 1, "a", "b")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit(1)).withColumn("place", F.lit("p"))
    one = (("", ""), ("a", "y"), ("a", "z"), ("b", "later"))
    assert nodes(turns) == by_grouping({1: one, 2: (*one[:2], ("a", "y"))})
    assert nodes(turns.limit(0)) == []


def test_a_long_conversation(spark):
    turns = spark.range(60_000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.lit("a").alias("role"), F.lit("ab").alias("text"))
    turns = turns.union(turns.where("turn < 50000").withColumn("conv_id", F.lit(8)))
    root = prefix_trie(sequences(turns)).where("depth = 0").first()
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_chars) == (2, 1, 1, 100_000)


def test_digest_of_conversations_that_end_at_a_node(spark):
    turns = spark.createDataFrame([(conv_id, 0, "a", "same") for conv_id in (10, 9, 100)] + [(11, 0, "a", "same"), (11, 1, "b", "more")], SCHEMA)
    found = {row.depth: row.ends_sha256 for row in trie_nodes(turns, turns.select("conv_id").distinct()).collect()}
    assert found == {depth: hashlib.sha256(ids).hexdigest() for depth, ids in ((0, b""), (1, b"9,10,100"), (2, b"11"))}
