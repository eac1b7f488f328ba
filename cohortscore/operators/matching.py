"""Matching candidates' investor mentions to priority investor firms.

All tiers match distinct lower-cased names first and join the name pairs back
to the mentions, so a name mentioned by many candidates is compared once.
Every tier is an equi-join. Containment is joined on short pieces of the names:
a contained name is looked up by its rarest piece, so no list has to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.text import strip_ws
from .entries import investor_mentions, priority_filter

RULES = C.DEFAULT.matching
#: Characters of the pieces that containment is joined on.
PIECE_LENGTH = 4


def mentions(candidates: DataFrame) -> DataFrame:
    """(row_id, name, lname): investors split on ``;`` and trimmed, empty pieces dropped."""
    return (investor_mentions(candidates, drop_placeholders=False)
            .select("row_id", F.col("investor").alias("name"), F.lower("investor").alias("lname")))


def priority_firms(firms: DataFrame, rules: C.MatchingRules = RULES) -> DataFrame:
    """(firm_row_id, list_pos, firm_name, flname) of priority firms with a stored name."""
    return (priority_filter(firms, rules).where(F.col("has_name"))
            .select(F.col("row_id").alias("firm_row_id"), "list_pos", F.col("name").alias("firm_name"),
                    F.lower("name").alias("flname")))


def base_name(lname: Column, rules: C.MatchingRules = RULES) -> Column:
    """Strip each corporate suffix once, in order, when it ends the name after white space."""
    out = lname
    for s in rules.suffixes:
        out = F.regexp_replace(out, r"\s+" + s + r"\z", "")
    return strip_ws(out)


def _pairs(name_pairs: DataFrame, ment: DataFrame) -> DataFrame:
    return ment.join(name_pairs, "lname").select("row_id", "firm_row_id").distinct()


def match_exact(ment: DataFrame, firms: DataFrame) -> DataFrame:
    names = ment.select("lname").distinct()
    pairs = names.join(firms.select(F.col("flname").alias("lname"), "firm_row_id"), "lname")
    return _pairs(pairs, ment)


def match_base_name(ment: DataFrame, firms: DataFrame, rules: C.MatchingRules = RULES) -> DataFrame:
    names = ment.select("lname").distinct().withColumn("base", base_name(F.col("lname"), rules))
    fb = firms.select("firm_row_id", base_name(F.col("flname"), rules).alias("base"))
    pairs = names.where(F.col("base") != "").join(fb, "base").select("lname", "firm_row_id")
    return _pairs(pairs, ment)


def clean_aliases(aliases: DataFrame) -> DataFrame:
    return aliases.select(F.lower(strip_ws(F.col("abbreviation"))).alias("abbr"),
                          F.lower(strip_ws(F.col("expansion"))).alias("expansion")).distinct()


def _pieces(name: Column, size: Column) -> Column:
    """The distinct pieces of ``size`` characters of a name; none when it is shorter."""
    starts = F.sequence(F.lit(1), F.length(name) - size + 1)
    return F.when(F.length(name) >= size, F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, size)))) \
        .otherwise(F.array().cast("array<string>"))


def containing(holders: DataFrame, parts: DataFrame, shortest: int = PIECE_LENGTH) -> DataFrame:
    """(holder, part) for each distinct holder that contains a distinct part of at least ``shortest`` characters.

    Holders are joined by all their short pieces, parts by the one piece that the
    fewest holders have.
    """
    sizes = range(min(shortest, PIECE_LENGTH), PIECE_LENGTH + 1)
    held = holders.select("holder").distinct().select("holder", F.explode(F.flatten(F.array(
        *(_pieces(F.col("holder"), F.lit(n)) for n in sizes)))).alias("piece"))
    spread = held.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    keys = (parts.select("part").distinct().where(F.length("part") >= shortest)
            .select("part", F.explode(_pieces(F.col("part"), F.least(F.length("part"), F.lit(PIECE_LENGTH)))).alias("piece"))
            .join(spread, "piece").groupBy("part").agg(F.min(F.struct("n", "piece")).alias("rarest")))
    return (held.join(keys.select("part", F.col("rarest.piece").alias("piece")), "piece")
            .where(F.col("holder").contains(F.col("part"))).select("holder", "part"))


def match_alias(ment: DataFrame, firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """One name equals an abbreviation and the other contains its expansion, either way round."""
    al = clean_aliases(aliases)
    parts = al.select(F.col("expansion").alias("part"))
    names = ment.select("lname").distinct()
    # Mention is the abbreviation and a firm contains the expansion.
    firm_side = containing(firms.select(F.col("flname").alias("holder")), parts, shortest=0)
    a = (firms.join(firm_side, F.col("flname") == F.col("holder"))
         .join(al, F.col("part") == F.col("expansion"))
         .select(F.col("abbr").alias("lname"), "firm_row_id").join(names, "lname"))
    # Firm is the abbreviation and a mention contains the expansion.
    name_side = containing(names.select(F.col("lname").alias("holder")), parts, shortest=0)
    b = (firms.join(al, F.col("flname") == F.col("abbr"))
         .join(name_side, F.col("expansion") == F.col("part"))
         .select(F.col("holder").alias("lname"), "firm_row_id"))
    return _pairs(a.select("lname", "firm_row_id").unionByName(b), ment)


def match_contains(ment: DataFrame, firms: DataFrame, rules: C.MatchingRules = RULES) -> DataFrame:
    """One lower-cased name contains the other, and the contained name is longer than three characters."""
    names, firm_names = ment.select("lname"), firms.select("flname")
    shortest = rules.min_contained_length
    in_mention = containing(names.toDF("holder"), firm_names.toDF("part"), shortest).toDF("lname", "flname")
    in_firm = containing(firm_names.toDF("holder"), names.toDF("part"), shortest).toDF("flname", "lname")
    pairs = in_mention.unionByName(in_firm).join(firms.select("flname", "firm_row_id"), "flname")
    return _pairs(pairs.select("lname", "firm_row_id"), ment)


def all_matches(ment: DataFrame, firms: DataFrame, aliases: DataFrame) -> DataFrame:
    return (match_exact(ment, firms).unionByName(match_base_name(ment, firms))
            .unionByName(match_alias(ment, firms, aliases)).unionByName(match_contains(ment, firms))
            .distinct())


def investor_connections(candidates: DataFrame, firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per candidate, the matched priority firms' names in list order joined by ``; ``, or null."""
    ment = mentions(candidates)
    pf = priority_firms(firms)
    matched = all_matches(ment, pf, aliases).join(pf.select("firm_row_id", "list_pos", "firm_name"), "firm_row_id")
    grouped = matched.groupBy("row_id").agg(F.array_sort(F.collect_list(
        F.struct("list_pos", "firm_row_id", "firm_name"))).alias("_f"))
    conn = grouped.select("row_id", F.array_join(F.transform("_f", lambda x: x["firm_name"]), "; ").alias("connections"))
    return candidates.select("row_id").join(conn, "row_id", "left")
