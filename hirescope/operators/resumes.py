"""Match what users have done, by resume and skill history, with current postings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import strip_unicode, term_set
from hirescope.operators.best_matches import best_matches
from hirescope.operators.joins import bounded_broadcast
from hirescope.operators.recommend import posting_terms

# Names such as `c++`, `.net` and `vue.js`, or a run of other letters, such as Korean ones.
_LATIN = r"\.?[a-z0-9]+(?:\.[a-z0-9]+)*[+#]*"
_TOKEN = _LATIN + r"|[\p{L}&&[^a-z]]+"
# Characters by which exact terms meet texts.
_START = 4
# Up to this many terms are sent to the texts; more are joined by shuffles.
_BROADCAST_TERMS = 200_000


def tokens(text: Column) -> Column:
    """Lower-cased words of free text, cut where Latin letters meet others (`Java와` is `java`, `와`)."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), F.lit(0))


def _candidates(words: Column, most_words: int, most_letters: int) -> Column:
    """Everything in a list of words that could be a term of so many words and letters.

    A word of other than Latin letters may carry an ending, so its beginnings
    of two letters or more count as well.
    """

    def ending(at: Column, size: int) -> Column:
        phrase = F.array_join(F.slice(words, at, size), " ")
        last = F.element_at(words, at + (size - 1))
        cut = F.least(F.length(last) - 1, F.lit(most_letters))
        endings = F.when(~last.rlike(r"^[.a-z0-9]") & (cut >= 2), F.sequence(F.length(last) - cut, F.length(last) - 2)).otherwise(
            F.array().cast("array<int>")
        )
        shorter = F.transform(endings, lambda n: F.substring(phrase, F.lit(1), F.length(phrase) - n))
        return F.when(at + (size - 1) <= F.size(words), F.concat(F.array(phrase), shorter)).otherwise(F.array().cast("array<string>"))

    places = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(places, lambda at: F.concat(*(ending(at, n) for n in range(1, most_words + 1)))))


def terms_in_texts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(user_id, term, times, length): which `terms` (term) the texts (user_id, body) mention.

    All terms are looked up in one pass over a text, by joining what could be
    a term; so neither their number nor the texts' length is limited. `length`
    is the text's number of words. What could be a term is far more than the
    texts it comes from, which Spark doesn't see, so it is never broadcast.
    """
    words = terms.select("term", tokens(F.col("term")).alias("words")).where(F.size("words") > 0)
    known = words.select("term", F.array_join("words", " ").alias("phrase"), F.size("words").alias("n"))
    longest = known.agg(F.max("n").alias("words"), F.max(F.length("phrase")).alias("letters"), F.count("*").alias("terms")).first()
    known = F.broadcast(known) if longest.terms <= _BROADCAST_TERMS else known
    found = texts.select("user_id", tokens(F.col("body")).alias("words")).select(
        "user_id", F.size("words").alias("length"), F.explode(_candidates(F.col("words"), longest.words or 1, longest.letters or 1)).alias("phrase")
    )
    return found.hint("merge").join(known, "phrase").groupBy("user_id", "term", "length").agg(F.count("*").alias("times"))


def skill_evidence(
    texts: DataFrame, history: DataFrame, terms: DataFrame, half_months: float = 12.0, history_weight: float = 2.0
) -> DataFrame:
    """(user_id, term, evidence): how well resume and skill history show each skill.

    Mentions count less the more there are and the longer the text is (the
    BM25 formula with k1 = 1.2 and b = 0.75). Months of use approach
    `history_weight`, half of it after `half_months`. Equal entries of a user's
    history were entered twice and count once.
    """
    mentions = terms_in_texts(texts, terms)
    average = texts.agg(F.avg(F.size(tokens(F.col("body"))))).first()[0] or 1.0
    length = 0.25 + 0.75 * F.col("length") / average
    written = mentions.select("user_id", "term", (F.col("times") * 2.2 / (F.col("times") + 1.2 * length)).alias("evidence"))
    used = (
        history.select("user_id", F.lower(strip_unicode(F.col("skill"))).alias("term"), "months").distinct()
        .groupBy("user_id", "term").agg(F.sum("months").alias("months")).where("months > 0")
        .join(terms, "term", "left_semi")
        .select("user_id", "term", (history_weight * F.col("months") / (F.col("months") + half_months)).alias("evidence"))
    )
    return written.unionByName(used).groupBy("user_id", "term").agg(F.sum("evidence").alias("evidence"))


def match_resumes(
    latest: DataFrame, users: DataFrame, texts: DataFrame, history: DataFrame, benefit_terms: DataFrame, k: int = 10
) -> DataFrame:
    """(user_id, rank, id, score): the current postings that fit what users have done.

    A posting's skills are its keywords without benefits. Rare skills weigh
    more, by ln(1 + postings / postings with the skill), and long keyword lists
    are discounted by the root of their length. Accounts without a profile get
    nothing, nor do users who show no skill that is asked for.
    """
    asked = posting_terms(latest).join(benefit_terms.select(F.lower("keyword").alias("term")), "term", "left_anti")
    lengths = asked.groupBy("id").agg((1 / F.sqrt(F.count("*"))).alias("value"))
    n = lengths.count()
    rarity = asked.groupBy("term").agg(F.log1p(F.lit(float(n)) / F.count("*")).alias("rarity"))
    evidence = skill_evidence(texts, history, rarity.select("term")).join(users.select("user_id"), "user_id", "left_semi")
    wanted = evidence.join(rarity, "term").select(F.col("user_id").alias("query"), "term", (F.col("evidence") * F.col("rarity")).alias("weight"))
    return best_matches(wanted, asked.join(lengths, "id"), k).select(F.col("query").alias("user_id"), "rank", "id", "score")


def exact_terms_in_texts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(user_id, skill) for each term (skill) that a text (user_id, body) holds with no Latin letter or digit next to it.

    Unlike `terms_in_texts`, this finds terms anywhere in unspaced text. Texts
    meet terms by their first characters; whole terms are then confirmed. Each
    text has very many of these, so they are never broadcast, nor are the texts.
    """
    bodies = texts.where("body IS NOT NULL").select("user_id", F.lower("body").alias("body"))
    following = F.array_distinct(F.regexp_extract_all("body", F.lit(rf"(?s)(?<![a-z0-9])(?=(.{{1,{_START}}}))"), F.lit(1)))
    starts = F.array_distinct(F.flatten(F.transform(following, lambda t: F.array(*[F.substring(t, 1, n) for n in range(1, _START + 1)]))))
    possible = bodies.select("user_id", F.explode(starts).alias("start")).hint("merge").join(
        bounded_broadcast(terms.select("skill", F.substring("skill", 1, _START).alias("start")), _BROADCAST_TERMS), "start"
    )
    escaped = F.regexp_replace("skill", r"([^\p{L}\p{N}])", r"\\$1")
    pattern = F.concat(F.lit("(?<![a-z0-9])"), escaped, F.lit("(?![a-z0-9])"))
    confirmed = possible.select("user_id", "skill").distinct().join(bodies.hint("merge"), "user_id").where(F.regexp_like("body", pattern))
    return confirmed.select("user_id", "skill").distinct()


def build_skill_profiles(
    keywords: DataFrame, users: DataFrame, texts: DataFrame, history: DataFrame, benefit_terms: DataFrame
) -> DataFrame:
    """Per user and skill: whether profile, skill history and resume show it, and its months of use.

    Resumes are searched for the postings' `keywords` (keyword) without
    benefits; profile and history may name other skills. Skills are compared
    stripped and in lower case. Accounts without a profile are left out.
    """

    def skill(name: str) -> Column:
        return F.lower(strip_unicode(F.col(name))).alias("skill")

    vocabulary = keywords.select("keyword").distinct().select(skill("keyword")).where("skill != ''").distinct().join(
        benefit_terms.select(skill("keyword")), "skill", "left_anti"
    )
    shown = {
        "in_profile": users.select("user_id", F.explode(term_set("skills")).alias("skill"), F.lit(0).alias("months")),
        "in_history": history.select("user_id", skill("skill"), F.greatest("months", F.lit(0)).alias("months")),
        "in_resume": exact_terms_in_texts(texts, vocabulary).withColumn("months", F.lit(0)),
    }
    rows = reduce(DataFrame.unionByName, [df.withColumn("source", F.lit(name)) for name, df in shown.items()])
    return (
        rows.where("skill != ''").join(users.select("user_id"), "user_id", "left_semi").groupBy("user_id", "skill")
        .agg(*[F.bool_or(F.col("source") == name).alias(name) for name in shown], F.sum("months").alias("months"))
    )
