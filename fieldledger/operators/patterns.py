"""Rules whose codes are patterns, where each ``*`` stands for any run of characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matched_patterns(df: DataFrame, code: str, rules: DataFrame, pattern: str = "pattern") -> DataFrame:
    """Each row of ``df`` with each rule whose pattern fits its whole code; case counts.

    Rules are looked up by what stands before their first ``*`` and after their last one, so a row meets only rules
    that share both with its code. The lengths of these ends, of which there are few, are all that leaves the
    cluster. A null code or pattern fits nothing.
    """
    p = F.col(pattern)
    head = F.substring_index(p, "*", 1)
    tail = F.when(F.instr(p, "*") > 0, F.substring_index(p, "*", -1)).otherwise("")
    escaped = F.regexp_replace(p, r"([\\%_])", r"\\$1")
    keyed = rules.where(p.isNotNull()).withColumns({
        "__head": head, "__tail": tail, "__like": F.replace(escaped, F.lit("*"), F.lit("%"))})
    keyed = keyed.withColumns({"__before": F.length("__head"), "__after": F.length("__tail")})
    shapes = [(r[0], r[1]) for r in keyed.select("__before", "__after").distinct().collect()]
    if not shapes:
        return df.join(rules.limit(0), F.lit(False))
    ends = F.array(*[F.when(F.length(code) >= before + after, F.struct(
        F.lit(before).alias("__before"), F.lit(after).alias("__after"), F.substring(code, 1, before).alias("__head"),
        F.substring(F.col(code), F.length(code) - after + 1, F.lit(after)).alias("__tail"))) for before, after in shapes])
    rows = df.withColumn("__ends", F.explode(F.filter(ends, lambda x: x.isNotNull()))).select(*df.columns, "__ends.*")
    return (rows.join(keyed, ["__before", "__after", "__head", "__tail"]).where(F.expr(f"`{code}` LIKE __like"))
            .drop("__before", "__after", "__head", "__tail", "__like"))
