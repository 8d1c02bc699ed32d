"""Merchant names that mean one merchant: grouped over case, punctuation, spacing and typing errors.

A name's words are its runs of letters and digits, in lower case. Two names are linked if their words
read the same without spaces, or if they differ in one word by one typing error. No two names are ever
compared: each writes down the patterns that its words would share with a misspelt name, such as
`starb*cks coffee`, and names with a pattern in common are linked through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.store import written

MIN_LETTERS = 5  # shorter words and words with digits must be equal


def name_words(name: Column) -> Column:
    return F.regexp_extract_all(F.lower(name), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def misspelt(words: Column, first: int, after: int, change) -> Column:
    """The name once for each letter that `change` rewrites, but for the first letters of words.

    `change` gets a word and the place of a letter, and replaces it and the `after` ones behind it. Only
    words of at least `first` letters, without digits, are changed.
    """
    def at_word(word: Column, place: Column) -> Column:
        def at_letter(letter: Column) -> Column:
            new = F.concat(F.substring(word, F.lit(1), letter - 1), change(word, letter),
                           F.substring(word, letter + after + 1, F.length(word)))
            return F.array_join(F.transform(words, lambda w, i: F.when(i == place, new).otherwise(w)), " ")

        long = F.length(word) >= F.lit(first)
        return F.when(long & ~word.rlike(r"\p{Nd}"), F.transform(
            F.sequence(F.lit(2), F.length(word) - after), at_letter)).otherwise(F.array().cast("array<string>"))

    return F.flatten(F.transform(words, at_word))


def swapped(word: Column, letter: Column) -> Column:
    """Two neighbouring letters in a fixed order, so that it doesn't matter which came first."""
    a, b = F.substring(word, letter, F.lit(1)), F.substring(word, letter + 1, F.lit(1))
    return F.concat(F.lit("<"), F.least(a, b), F.greatest(a, b), F.lit(">"))


def name_links(names: DataFrame) -> DataFrame:
    """Links (a, b) between spelt-out names (`form`: the words with single spaces between them).

    Of the names that share a pattern, each is linked to the first.
    """
    forms = names.select("form", F.split("form", " ").alias("words"))
    words = F.col("words")
    patterns = forms.select("form", F.explode(F.concat(
        F.array(F.concat(F.lit("="), F.array_join("words", ""))),
        misspelt(words, MIN_LETTERS, 0, lambda word, letter: F.lit("*")),
        misspelt(words, MIN_LETTERS, 1, swapped))).alias("pattern"))
    return (_links_through(patterns).unionByName(
        # A letter too many: what is left without it must be a name itself.
        forms.select(F.col("form").alias("b"), F.explode(misspelt(
            words, MIN_LETTERS + 1, 0, lambda word, letter: F.lit(""))).alias("a"))
        .join(forms.select(F.col("form").alias("a")), "a").select("a", "b"))).distinct()


def _links_through(patterns: DataFrame) -> DataFrame:
    first = (patterns.groupBy("pattern").agg(F.min("form").alias("a"), F.max("form").alias("last"))
             .where("a <> last").select("pattern", "a"))
    return patterns.join(first, "pattern").where("form <> a").select("a", F.col("form").alias("b"))


def connected_groups(links: DataFrame) -> DataFrame:
    """For each linked `form` the first one in its group, as `first`.

    Each step takes over the first form that a neighbour knows, and then what that one knows, so that
    long chains need few steps.
    """
    links = written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    groups = written(links.groupBy(F.col("a").alias("form")).agg(F.min(F.least("a", "b")).alias("first")), "groups")
    while True:
        near = (links.join(groups.select(F.col("form").alias("b"), "first"), "b")
                .groupBy(F.col("a").alias("form")).agg(F.min("first").alias("near")))
        known = groups.join(near, "form").select("form", "first", F.least("first", "near").alias("new"))
        further = groups.select(F.col("form").alias("new"), F.col("first").alias("further"))
        step = written(known.join(further, "new").select("form", "first", F.least("new", "further").alias("new")), "groups")
        groups = step.select("form", F.col("new").alias("first"))
        if step.where("new <> first").isEmpty():
            return groups


def merchant_name_groups(ledger: DataFrame) -> DataFrame:
    """Each merchant name of the ledger with its group's name and number of names.

    A group is called by its name with the most ledger rows, of equals the first by code point.
    """
    names = (ledger.where(F.col("tx_merchant").isNotNull()).groupBy("tx_merchant").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("form", F.array_join(name_words(F.col("tx_merchant")), " ")))
    names = written(names, "merchant-names")
    groups = connected_groups(name_links(names.where("form <> ''").select("form").distinct()))
    # Names without any letter or digit stand alone.
    own = F.when(F.col("form") == "", F.concat(F.lit(" "), F.col("tx_merchant"))).otherwise(F.coalesce("first", "form"))
    placed = names.join(groups, "form", "left").withColumn("group", own)
    called = placed.groupBy("group").agg(
        F.min_by("tx_merchant", F.struct(-F.col("rows"), F.col("tx_merchant"))).alias("group_name"),
        F.count(F.lit(1)).alias("names"))
    return placed.join(called, "group").select("tx_merchant", "group_name", "names")
