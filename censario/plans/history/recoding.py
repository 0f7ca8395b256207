"""Entity resolution for municipalities across code and name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.operators.components import connected_components
from censario.operators.skew import join_summary
from censario.plans.series import get_code_name_pairs
from censario.storage import materialise


def group_linked_codes(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Assign each code to a connected component, linking codes that share a name.

    Codes and names change at different times, so a municipality's codes are transitively linked.
    ``group_code`` is the group's smallest code and ``current_code`` is its smallest stored code.
    """
    code = F.col("cod_espazo")
    pairs = materialise(get_code_name_pairs(lines, municipalities), "code-names")
    named_pairs = pairs.filter(F.col("nombre") != "")
    # Linking each code to the name's smallest code gives the same components as linking all pairs.
    min_code_per_name = named_pairs.groupBy("nombre").agg(F.min(code).alias("hub"))
    components = connected_components(
        join_summary(named_pairs, min_code_per_name, ["nombre"]), "cod_espazo", "hub"
    )

    codes = pairs.groupBy(code).agg(F.bool_or("is_stored").alias("is_stored"))
    members = codes.join(components, code == F.col("node"), "left").select(
        code, "is_stored", F.coalesce("root", code).alias("group_code")
    )
    groups = members.groupBy("group_code").agg(
        F.count("*").alias("n_codes"),
        F.min(F.when(F.col("is_stored"), code)).alias("current_code"),
    )
    return join_summary(members, groups, ["group_code"]).select(code, *groups.columns)
