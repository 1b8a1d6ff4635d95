"""Companies behind differently spelled names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.collection import distinct_items
from hirescope.operators.components import connected_groups
from hirescope.operators.ranking import competition_rank


def _name(column: str = "company_name") -> Column:
    return F.concat(F.lit("n:"), F.col(column))


def _page(column: str = "href") -> Column:
    # Sorts before every name, so a company with pages is named after the least of them.
    return F.concat(F.lit("h:"), F.col(column))


def _facts(responses: DataFrame, items: DataFrame) -> DataFrame:
    ok = responses.where(F.col("status") == 200).select("response_id")
    return distinct_items(items.join(ok, "response_id", "left_semi")).select(
        "id", F.col("company.detail.name").alias("company_name"), F.col("company.detail.href").alias("href")
    )


def company_groups(responses: DataFrame, items: DataFrame) -> DataFrame:
    """(node, smallest): names and company pages that items link, directly or through others."""
    return connected_groups(_facts(responses, items).where("company_name IS NOT NULL AND href IS NOT NULL").select(_name().alias("a"), _page().alias("b")))


def _companies(names: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each name's `company` and `entity`, the least page of the company; a name without pages is its own company."""
    known = groups.select(F.col("node").alias("_node"), "smallest")
    joined = names.join(known, _name() == F.col("_node"), "left")
    return joined.select(names["*"], F.coalesce("smallest", _name()).alias("company"), F.substring("smallest", 3, 1 << 30).alias("entity"))


def company_entities(responses: DataFrame, items: DataFrame, groups: DataFrame) -> DataFrame:
    """(company_name, entity, entity_postings) for every spelling of a name.

    Postings are counted under any of the company's names and pages.
    """
    facts = _facts(responses, items)
    # An item with both has them in one group.
    nodes = facts.where("id IS NOT NULL").select("id", F.coalesce(_name(), _page()).alias("node")).where("node IS NOT NULL").distinct()
    company = F.coalesce("smallest", "node").alias("company")
    postings = nodes.join(groups, "node", "left").groupBy(company).agg(F.count_distinct("id").alias("entity_postings"))
    names = _companies(facts.where("company_name IS NOT NULL").select("company_name").distinct(), groups)
    return names.join(postings, "company", "left").select("company_name", "entity", F.coalesce("entity_postings", F.lit(0)).alias("entity_postings"))


def company_postings_by_entity(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Companies of each day ranked by open postings, with their commonest spelling that day.

    A posting with two spellings counts once; equal counts share a rank.
    """
    rows = postings.where("id IS NOT NULL AND company_name IS NOT NULL").select("snapshot_date", "company_name", "id").distinct()
    spelled = rows.groupBy("snapshot_date", "company_name").agg(F.count("*").alias("n"))
    spelled = _companies(spelled, groups)
    company = ["snapshot_date", "company"]
    per_company = spelled.groupBy(*company).agg(
        F.min(F.struct((-F.col("n")).alias("order"), "company_name")).alias("top"),
        F.first("entity").alias("entity"),
        F.count("*").alias("spellings"),
        F.sum("n").alias("postings"),
    )
    # Only companies with several spellings can have counted a posting twice.
    several = spelled.join(per_company.where("spellings > 1").select(*company), company, "left_semi")
    distinct = rows.join(several.select("snapshot_date", "company_name", "company"), ["snapshot_date", "company_name"])
    distinct = distinct.groupBy(*company).agg(F.count_distinct("id").alias("distinct"))
    counted = per_company.join(distinct, company, "left").withColumn("postings", F.coalesce("distinct", "postings"))
    return competition_rank(counted, ["snapshot_date"], "postings").select(
        "snapshot_date", "top.company_name", "entity", "spellings", "postings", "rank"
    )
