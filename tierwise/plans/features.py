"""Feature tables of the tier model.

For every tiered member the job builds one wide row:

* spend by emergency/inpatient flag combination (elective N_N, emergency S_N,
  inpatient N_S, both S_S) in d0, d1 and the six-month window,
* six-month counts of encounters with each clinical flag and consultations,
* register attributes (valid register rows, fan-out kept), tenure in days
  and a numeric age, imputed per tier where the tier calls for it.

The pivots are written as conditional sums over an explicit list of flag
combinations, so every column exists even when a combination never occurs
and the whole pivot is one aggregation (one shuffle, partial sums on the map
side - the member with a large share of the claim rows collapses early).
All per-member inputs are joined on ``member_code`` only, so Spark keeps one
hash partitioning across the chain of joins.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.periods import span, tiering_periods
from tierwise.functions.text import to_number
from tierwise.plans.common import ANCHOR, TIER_LABELS, current_claim_items, encounters, enrollment
from tierwise.plans.risk import CURRENT_ITEMS_CTE, RERANK_CTE, tiers_for
from tierwise.session import stage, table_root
from tierwise.sources.sinks import publish

SPEND = "decimal(28,2)"
# Flag combinations (flg_er, flg_inpatient) in column order: elective,
# emergency, inpatient, emergency and inpatient.
FLAG_COMBINATIONS = [("N", "N"), ("S", "N"), ("N", "S"), ("S", "S")]
# Encounter flag column -> six-month count column.
CLINICAL_FLAGS = {
    "flg_onco": "d6_onco",
    "flg_dialysis": "d6_dialise",
    "flg_hemodialysis": "d6_hemodialise",
    "flg_chemo": "d6_quimio",
    "flg_radio": "d6_radio",
    "flg_home": "d6_atdom",
    "flg_er": "d6_qtd_ps",
}
# Validity overlap a register row needs to be used for member attributes.
REGISTER_VALID_FROM_MAX = dt.date(2022, 1, 1)
REGISTER_VALID_TO_MIN = dt.date(2020, 6, 1)


def spend_column(period: str, er: str, inpatient: str) -> str:
    if period == "d6":
        return f"d6_gasto{er}_{inpatient}"
    return f"{period}_{er}_{inpatient}"


PIVOT_COLUMNS = [spend_column(p, e, i) for p in ("d0", "d1", "d6") for e, i in FLAG_COMBINATIONS]
COUNT_COLUMNS = list(CLINICAL_FLAGS.values()) + ["d6_qtd_consulta"]
FEATURE_COLUMNS = (
    ["member_code"]
    + [c for c in PIVOT_COLUMNS if not c.startswith("d6")]
    + COUNT_COLUMNS
    + [c for c in PIVOT_COLUMNS if c.startswith("d6")]
    + ["valid_from", "valid_to", "qtd_idade", "birth_date", "state", "plan", "portfolio", "tempo_sas", "target"]
)


def flag_spend_pivot(current: DataFrame, anchor: dt.date = ANCHOR, presence: bool = False) -> DataFrame:
    """Per member, spend by flag combination in d0, d1 and d6 (zero-filled).

    Only items with member and both flags set count.  With ``presence`` the
    result also carries ``has_d0``, ``has_d1``, ``has_d6``: whether the member
    has such an item in the period.
    """
    periods = tiering_periods(anchor)
    whole = span(periods)
    items = current.filter(F.col("member_code").isNotNull() & F.col("flg_er").isNotNull()
                           & F.col("flg_inpatient").isNotNull() & whole.contains("service_date"))
    zero = F.lit(0).cast(SPEND)
    aggs = []
    for p in periods:
        for er, inp in FLAG_COMBINATIONS:
            cond = p.contains("service_date") & (F.col("flg_er") == er) & (F.col("flg_inpatient") == inp)
            aggs.append(F.coalesce(F.sum(F.when(cond, F.col("paid"))).cast(SPEND), zero)
                        .alias(spend_column(p.name, er, inp)))
    if presence:
        aggs += [F.max(p.contains("service_date")).alias(f"has_{p.name}") for p in periods]
    return items.groupBy("member_code").agg(*aggs)


def semester_flag_counts(encs: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Per member, six-month counts of encounters per clinical flag and the
    sum of consultations (encounters one row per encounter_id)."""
    d6 = tiering_periods(anchor)[2]
    rows = encs.filter(F.col("member_code").isNotNull() & d6.contains("service_date"))
    aggs = [F.count(F.when(F.col(flag) == "S", True)).alias(name) for flag, name in CLINICAL_FLAGS.items()]
    aggs.append(F.coalesce(F.sum("visits"), F.lit(0)).cast("long").alias("d6_qtd_consulta"))
    return rows.groupBy("member_code").agg(*aggs)


def register_valid(register: DataFrame) -> DataFrame:
    """Register rows whose validity overlaps the study span, repeats collapsed."""
    ok = ((F.col("valid_from") <= F.lit(REGISTER_VALID_FROM_MAX))
          & (F.col("valid_to") >= F.lit(REGISTER_VALID_TO_MIN)))
    return register.filter(ok).distinct()


def tenure_days(anchor: dt.date = ANCHOR) -> F.Column:
    """Days from valid_from to the anchor (negative when validity starts later)."""
    return F.datediff(F.lit(anchor), F.col("valid_from")).cast("double")


def cohort_flag_spend(current: DataFrame, tiers: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Spend of every tiered member by period (d0, d1) and flag pair, NULL
    flags as their own group; aggregated before joining the tier table."""
    d0, d1, _ = tiering_periods(anchor)
    items = current.filter(F.col("member_code").isNotNull()
                           & (d0.contains("service_date") | d1.contains("service_date")))
    period = F.when(d0.contains("service_date"), "d0").otherwise("d1")
    spend = (items.groupBy("member_code", period.alias("period"), "flg_er", "flg_inpatient")
             .agg(F.sum("paid").cast(SPEND).alias("gasto")))
    tipo = tiers.select("member_code", F.col("target"))
    return (spend.join(tipo, "member_code")
            .select(_tipo(F.col("target")).alias("tipo"), "member_code", "period", "flg_er", "flg_inpatient", "gasto"))


def _tipo(target: F.Column) -> F.Column:
    return (F.when(target == 1, TIER_LABELS[1]).when(target == 2, TIER_LABELS[2])
            .when(target == 3, TIER_LABELS[3]))


@dataclass(frozen=True)
class TierSpec:
    """How one tier's feature table is built."""

    target: int
    label: str
    age_fill: float | None
    tenure_fill: float | None
    from_anchor_month: bool  # rows start from members with an anchor-month item; no imputation


TIER_SPECS = {
    1: TierSpec(1, "alto_risco", 47.0, 1200.0, False),
    2: TierSpec(2, "medio_risco", 44.0, 1100.0, False),
    3: TierSpec(3, "baixo_risco", None, None, True),
}


def member_features(current: DataFrame, encs: DataFrame, tiers: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """All tiered members with their spend pivots, clinical counts and block
    presence flags (absent values 0)."""
    pivot = flag_spend_pivot(current, anchor, presence=True)
    counts = semester_flag_counts(encs, anchor).withColumn("has_enc", F.lit(True))
    joined = (tiers.select("member_code", "target")
              .join(pivot, "member_code", "left")
              .join(counts, "member_code", "left"))
    zero_spend = F.lit(0).cast(SPEND)
    fills = {c: F.coalesce(F.col(c), zero_spend) for c in PIVOT_COLUMNS}
    fills.update({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in COUNT_COLUMNS})
    fills.update({c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_d0", "has_d1", "has_d6", "has_enc")})
    return joined.withColumns(fills)


def feature_base(features: DataFrame, register_rows: DataFrame, spec: TierSpec, anchor: dt.date = ANCHOR) -> DataFrame:
    """Feature table of one tier from :func:`member_features` and the valid
    register rows."""
    rows = features.filter(F.col("target") == spec.target)
    if spec.from_anchor_month:
        rows = rows.filter("has_d0")
    else:
        rows = rows.filter(F.col("has_d0") | F.col("has_d1") | F.col("has_d6") | F.col("has_enc"))
    register = register_rows.select("member_code", "valid_from", "valid_to", "age", "birth_date",
                                    "state", "plan", "portfolio")
    out = rows.drop("target").join(register, "member_code", "left")
    tenure = tenure_days(anchor)
    age = to_number("age")
    if spec.from_anchor_month:
        out = out.withColumn("tempo_sas", tenure).filter(F.col("tempo_sas").isNotNull())
        out = out.withColumn("qtd_idade", age)
    else:
        out = out.withColumn("tempo_sas", F.coalesce(tenure, F.lit(spec.tenure_fill)))
        out = out.withColumn("qtd_idade", F.coalesce(age, F.lit(spec.age_fill)))
    return out.withColumn("target", F.lit(spec.label)).select(*FEATURE_COLUMNS)


# Rare category values folded into a sibling before modelling.
PLAN_RECODE = {"NÃO INFORMADO": "ESPECIAL"}
PORTFOLIO_RECODE = {"PME+": "PME"}


def recode(col: str, mapping: dict[str, str]) -> F.Column:
    c = F.col(col)
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == old, new) if expr is None else expr.when(c == old, new)
    return expr.otherwise(c)


def blended(bases: list[DataFrame]) -> DataFrame:
    """Stack the tier feature tables and fold the rare category values."""
    out = bases[0]
    for b in bases[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out.withColumns({"plan": recode("plan", PLAN_RECODE),
                            "portfolio": recode("portfolio", PORTFOLIO_RECODE)}).select(*FEATURE_COLUMNS)


def tier_clinical_profile(base: DataFrame) -> DataFrame:
    """Average six-month clinical counts and spend per tier label."""
    d6_spend = sum(F.col(c).cast("double") for c in PIVOT_COLUMNS if c.startswith("d6"))
    return base.groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("member_code").alias("members"),
        F.avg("d6_onco").alias("avg_onco"),
        F.avg("d6_dialise").alias("avg_dialise"),
        F.avg("d6_quimio").alias("avg_quimio"),
        F.avg("d6_qtd_ps").alias("avg_qtd_ps"),
        F.avg("d6_qtd_consulta").alias("avg_qtd_consulta"),
        F.avg(d6_spend).alias("avg_d6_gasto"),
    )


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------

def _features(spark: SparkSession, data_dir: str, anchor: dt.date = ANCHOR) -> tuple[DataFrame, DataFrame]:
    tiers = tiers_for(spark, data_dir, anchor)
    features = stage(member_features(current_claim_items(spark, data_dir), encounters(spark, data_dir), tiers, anchor),
                     "member-features")
    return features, register_valid(enrollment(spark, data_dir))


def _tier_base(spark: SparkSession, data_dir: str, target: int) -> DataFrame:
    features, register = _features(spark, data_dir)
    return feature_base(features, register, TIER_SPECS[target])


def all_bases(spark: SparkSession, data_dir: str, anchor: dt.date = ANCHOR) -> list[DataFrame]:
    features, register = _features(spark, data_dir, anchor)
    return [feature_base(features, register, TIER_SPECS[t], anchor) for t in (1, 2, 3)]


def blended_for(spark: SparkSession, data_dir: str, anchor: dt.date = ANCHOR) -> DataFrame:
    """The blended modelling table of one anchor month, staged for reuse."""
    return stage(blended(all_bases(spark, data_dir, anchor)), "blended-base")


def care_flag_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_spend_pivot(current_claim_items(spark, data_dir))


def semester_flag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return semester_flag_counts(encounters(spark, data_dir))


def cohort_flag_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_flag_spend(current_claim_items(spark, data_dir), tiers_for(spark, data_dir))


def register_valid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_valid(enrollment(spark, data_dir))


def register_low_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid register rows of low-tier members with an anchor-month item, with tenure."""
    features, register = _features(spark, data_dir)
    low = features.filter((F.col("target") == 3) & F.col("has_d0")).select("member_code")
    return (register.join(low, "member_code", "left_semi").withColumn("tempo_sas", tenure_days()))


def feature_base_high_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return publish(_tier_base(spark, data_dir, 1), out or f"{table_root(spark)}/feature_base_high")


def feature_base_mid_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return publish(_tier_base(spark, data_dir, 2), out or f"{table_root(spark)}/feature_base_mid")


def feature_base_low_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return publish(_tier_base(spark, data_dir, 3), out or f"{table_root(spark)}/feature_base_low")


def blended_base_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return publish(blended(all_bases(spark, data_dir)), out or f"{table_root(spark)}/blended_base")


def tier_clinical_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_clinical_profile(blended_for(spark, data_dir))


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests to check the jobs above
# --------------------------------------------------------------------------

_PV_CTE = """
pv AS (
  SELECT member_code,
    coalesce(sum(paid) FILTER (WHERE service_date >= DATE '2021-03-01' AND service_date < DATE '2021-04-01' AND flg_er = 'N' AND flg_inpatient = 'N'), 0) AS d0_N_N,
    coalesce(sum(paid) FILTER (WHERE service_date >= DATE '2021-03-01' AND service_date < DATE '2021-04-01' AND flg_er = 'S' AND flg_inpatient = 'N'), 0) AS d0_S_N,
    coalesce(sum(paid) FILTER (WHERE service_date >= DATE '2021-03-01' AND service_date < DATE '2021-04-01' AND flg_er = 'N' AND flg_inpatient = 'S'), 0) AS d0_N_S,
    coalesce(sum(paid) FILTER (WHERE service_date >= DATE '2021-03-01' AND service_date < DATE '2021-04-01' AND flg_er = 'S' AND flg_inpatient = 'S'), 0) AS d0_S_S,
    coalesce(sum(paid) FILTER (WHERE service_date >= DATE '2021-02-01' AND service_date < DATE '2021-03-01' AND flg_er = 'N' AND flg_inpatient = 'N'), 0) AS d1_N_N,
    coalesce(sum(paid) FILTER (WHERE service_date >= DATE '2021-02-01' AND service_date < DATE '2021-03-01' AND flg_er = 'S' AND flg_inpatient = 'N'), 0) AS d1_S_N,
    coalesce(sum(paid) FILTER (WHERE service_date >= DATE '2021-02-01' AND service_date < DATE '2021-03-01' AND flg_er = 'N' AND flg_inpatient = 'S'), 0) AS d1_N_S,
    coalesce(sum(paid) FILTER (WHERE service_date >= DATE '2021-02-01' AND service_date < DATE '2021-03-01' AND flg_er = 'S' AND flg_inpatient = 'S'), 0) AS d1_S_S,
    coalesce(sum(paid) FILTER (WHERE flg_er = 'N' AND flg_inpatient = 'N'), 0) AS d6_gastoN_N,
    coalesce(sum(paid) FILTER (WHERE flg_er = 'S' AND flg_inpatient = 'N'), 0) AS d6_gastoS_N,
    coalesce(sum(paid) FILTER (WHERE flg_er = 'N' AND flg_inpatient = 'S'), 0) AS d6_gastoN_S,
    coalesce(sum(paid) FILTER (WHERE flg_er = 'S' AND flg_inpatient = 'S'), 0) AS d6_gastoS_S,
    bool_or(service_date >= DATE '2021-03-01') AS has_d0,
    bool_or(service_date >= DATE '2021-02-01' AND service_date < DATE '2021-03-01') AS has_d1
  FROM cur
  WHERE member_code IS NOT NULL AND flg_er IS NOT NULL AND flg_inpatient IS NOT NULL
    AND service_date >= DATE '2020-10-01' AND service_date < DATE '2021-04-01'
  GROUP BY member_code
)"""

_SC_CTE = """
enc AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1),
sc AS (
  SELECT member_code,
    count(*) FILTER (WHERE flg_onco = 'S') AS d6_onco,
    count(*) FILTER (WHERE flg_dialysis = 'S') AS d6_dialise,
    count(*) FILTER (WHERE flg_hemodialysis = 'S') AS d6_hemodialise,
    count(*) FILTER (WHERE flg_chemo = 'S') AS d6_quimio,
    count(*) FILTER (WHERE flg_radio = 'S') AS d6_radio,
    count(*) FILTER (WHERE flg_home = 'S') AS d6_atdom,
    count(*) FILTER (WHERE flg_er = 'S') AS d6_qtd_ps,
    coalesce(sum(visits), 0) AS d6_qtd_consulta
  FROM enc
  WHERE member_code IS NOT NULL AND service_date >= DATE '2020-10-01' AND service_date < DATE '2021-04-01'
  GROUP BY member_code
)"""

_RV_CTE = """
rv AS (
  SELECT DISTINCT * FROM enrollment
  WHERE valid_from <= DATE '2022-01-01' AND valid_to >= DATE '2020-06-01'
)"""

_FEAT_CTE = """
feat AS (
  SELECT t.member_code, t.target,
    coalesce(d0_N_N, 0) AS d0_N_N, coalesce(d0_S_N, 0) AS d0_S_N, coalesce(d0_N_S, 0) AS d0_N_S, coalesce(d0_S_S, 0) AS d0_S_S,
    coalesce(d1_N_N, 0) AS d1_N_N, coalesce(d1_S_N, 0) AS d1_S_N, coalesce(d1_N_S, 0) AS d1_N_S, coalesce(d1_S_S, 0) AS d1_S_S,
    coalesce(d6_onco, 0) AS d6_onco, coalesce(d6_dialise, 0) AS d6_dialise, coalesce(d6_hemodialise, 0) AS d6_hemodialise,
    coalesce(d6_quimio, 0) AS d6_quimio, coalesce(d6_radio, 0) AS d6_radio, coalesce(d6_atdom, 0) AS d6_atdom,
    coalesce(d6_qtd_ps, 0) AS d6_qtd_ps, coalesce(d6_qtd_consulta, 0) AS d6_qtd_consulta,
    coalesce(d6_gastoN_N, 0) AS d6_gastoN_N, coalesce(d6_gastoS_N, 0) AS d6_gastoS_N,
    coalesce(d6_gastoN_S, 0) AS d6_gastoN_S, coalesce(d6_gastoS_S, 0) AS d6_gastoS_S,
    coalesce(pv.has_d0, false) AS has_d0,
    (pv.member_code IS NOT NULL OR sc.member_code IS NOT NULL) AS has_any
  FROM tiers t LEFT JOIN pv USING (member_code) LEFT JOIN sc USING (member_code)
)"""

_PIVOT_CTE = f"{_PV_CTE},{_SC_CTE},{_RV_CTE},{_FEAT_CTE}"

FLAG_SPEND_PIVOT_SQL = f"""
WITH {CURRENT_ITEMS_CTE},
{_PV_CTE}
SELECT * EXCLUDE (has_d0, has_d1) FROM pv
"""

SEMESTER_FLAG_COUNTS_SQL = f"""
WITH {_SC_CTE}
SELECT * FROM sc
"""

REGISTER_VALID_SQL = """
SELECT DISTINCT * FROM enrollment
WHERE valid_from <= DATE '2022-01-01' AND valid_to >= DATE '2020-06-01'
"""

COHORT_FLAG_SPEND_SQL = f"""
WITH {CURRENT_ITEMS_CTE},
{RERANK_CTE}
SELECT CASE target WHEN 1 THEN 'alto_risco' WHEN 2 THEN 'medio_risco' ELSE 'baixo_risco' END AS tipo,
  c.member_code,
  CASE WHEN service_date >= DATE '2021-03-01' THEN 'd0' ELSE 'd1' END AS period,
  flg_er, flg_inpatient, sum(paid) AS gasto
FROM cur c JOIN tiers t ON c.member_code = t.member_code
WHERE service_date >= DATE '2021-02-01' AND service_date < DATE '2021-04-01'
GROUP BY ALL
"""

_FEATURE_SELECT = """
  f.member_code, d0_N_N, d0_S_N, d0_N_S, d0_S_S, d1_N_N, d1_S_N, d1_N_S, d1_S_S,
  d6_onco, d6_dialise, d6_hemodialise, d6_quimio, d6_radio, d6_atdom, d6_qtd_ps, d6_qtd_consulta,
  d6_gastoN_N, d6_gastoS_N, d6_gastoN_S, d6_gastoS_S, valid_from, valid_to"""


def _feature_base_select(target: int, label: str, age_fill, tenure_fill) -> str:
    if age_fill is None:
        return f"""
SELECT {_FEATURE_SELECT},
  TRY_CAST(trim(age) AS DOUBLE) AS qtd_idade, birth_date, state, plan, portfolio,
  datediff('day', valid_from, DATE '2021-03-01')::DOUBLE AS tempo_sas, '{label}' AS target
FROM feat f JOIN rv ON f.member_code = rv.member_code
WHERE f.target = {target} AND f.has_d0 AND valid_from IS NOT NULL
"""
    return f"""
SELECT {_FEATURE_SELECT},
  coalesce(TRY_CAST(trim(age) AS DOUBLE), {age_fill}) AS qtd_idade, birth_date, state, plan, portfolio,
  coalesce(datediff('day', valid_from, DATE '2021-03-01')::DOUBLE, {tenure_fill}) AS tempo_sas, '{label}' AS target
FROM feat f LEFT JOIN rv ON f.member_code = rv.member_code
WHERE f.target = {target} AND f.has_any
"""


_BASE_SELECTS = {
    1: _feature_base_select(1, "alto_risco", 47, 1200),
    2: _feature_base_select(2, "medio_risco", 44, 1100),
    3: _feature_base_select(3, "baixo_risco", None, None),
}
_FEATURE_CTES = f"""WITH {CURRENT_ITEMS_CTE},
{RERANK_CTE},
{_PIVOT_CTE}"""

FEATURE_BASE_HIGH_SQL = _FEATURE_CTES + _BASE_SELECTS[1]
FEATURE_BASE_MID_SQL = _FEATURE_CTES + _BASE_SELECTS[2]
FEATURE_BASE_LOW_SQL = _FEATURE_CTES + _BASE_SELECTS[3]

REGISTER_LOW_COHORT_SQL = _FEATURE_CTES + """
SELECT rv.*, datediff('day', valid_from, DATE '2021-03-01')::DOUBLE AS tempo_sas
FROM rv WHERE member_code IN (SELECT member_code FROM feat WHERE target = 3 AND has_d0)
"""


def _blended_sql(final_select: str) -> str:
    parts = " UNION ALL ".join(f"SELECT * FROM ({body})" for body in _BASE_SELECTS.values())
    return f"""{_FEATURE_CTES},
stacked AS ({parts}),
blended AS (
  SELECT * REPLACE (
    CASE WHEN plan = 'NÃO INFORMADO' THEN 'ESPECIAL' ELSE plan END AS plan,
    CASE WHEN portfolio = 'PME+' THEN 'PME' ELSE portfolio END AS portfolio)
  FROM stacked
)
{final_select}
"""


BLENDED_BASE_SQL = _blended_sql("SELECT * FROM blended")

TIER_CLINICAL_PROFILE_SQL = _blended_sql("""
SELECT target, count(*) AS rows, count(DISTINCT member_code) AS members,
  avg(d6_onco) AS avg_onco, avg(d6_dialise) AS avg_dialise, avg(d6_quimio) AS avg_quimio,
  avg(d6_qtd_ps) AS avg_qtd_ps, avg(d6_qtd_consulta) AS avg_qtd_consulta,
  avg(d6_gastoN_N::DOUBLE + d6_gastoS_N::DOUBLE + d6_gastoN_S::DOUBLE + d6_gastoS_S::DOUBLE) AS avg_d6_gasto
FROM blended GROUP BY target
""")
