"""People recorded twice in the employee master under slightly different spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.text import cleaned
from talentflow.sources.workspace import checkpoint_root

FREQUENT = 100  # records that may share a spelling of an email before names are looked at, too


def spellings(text: Column, deletions: int) -> Column:
    """Hashes of the text and of all texts left when up to ``deletions`` characters are taken out.

    Two texts that many edits apart, or fewer, have at least one in common.
    """
    found = shorter = F.array(text)
    for _ in range(deletions):
        shorter = F.array_distinct(F.flatten(F.transform(shorter, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))))))
        found = F.concat(found, shorter)
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))


def possible_duplicate_people(employees: DataFrame, max_distance: int = 1) -> DataFrame:
    """Pairs of records whose full names and emails are each at most ``max_distance`` edits apart.

    Texts are compared without surrounding white space and letter case.
    Records without an email are in no pair.  Candidates share a spelling of
    the email with some characters left out.  Where very many records do, as
    with a placeholder address, they must share one of the name as well.  No
    close pair is missed either way.
    """
    name = F.concat(*[F.coalesce(c, F.lit("")) for c in (cleaned("first_name"), F.lit(" "), cleaned("last_name"))])
    checkpoint_root(employees.sparkSession)
    people = employees.select("employee_id", name.alias("name"), cleaned("email").alias("email")).where(
        "email <> ''").checkpoint()
    # Each email has many spellings, so only numbers are sorted by them, once for all records with that email.
    same_key = Window.partitionBy("key")
    shared = (people.groupBy("email").count()
              .select(F.xxhash64("email").alias("email_key"), "count",
                      F.explode(spellings(F.col("email"), max_distance)).alias("key"))
              .withColumns({"emails": F.count(F.lit(1)).over(same_key), "records": F.sum("count").over(same_key)})
              # Records with the same email need to meet only once, under the email itself.
              .where("emails > 1 or (records > 1 and key = email_key)")
              .select("email_key", "key", (F.col("records") > FREQUENT).alias("frequent")))
    # Spark expects far fewer spellings than there are, and would broadcast too many.
    keyed = (people.withColumn("email_key", F.xxhash64("email")).join(shared.hint("merge"), "email_key")
             .drop("email_key").checkpoint())
    by_name = (keyed.where("frequent").withColumn("name_key", F.explode(spellings(F.col("name"), max_distance)))
               .withColumn("key", F.xxhash64("key", "name_key")).drop("name_key"))
    sides = keyed.where("not frequent").union(by_name).drop("frequent")
    a, b = (sides.select("key", *[F.col(c).alias(f"{side}_{short}") for c, short in
                                  (("employee_id", "id"), ("name", "name"), ("email", "email"))]).hint("merge")
            for side in ("first", "second"))
    distances = [F.levenshtein(f"first_{c}", f"second_{c}", max_distance) for c in ("name", "email")]
    return (a.join(b, "key").where(F.col("first_id") < F.col("second_id"))
            .select("first_id", "second_id", distances[0].alias("name_distance"), distances[1].alias("email_distance"))
            .where("name_distance >= 0 and email_distance >= 0").distinct())
