"""The beneficiary-provider-physician network of inpatient claims, as node and edge tables.

Nodes are beneficiaries, labelled providers (by fraud group) and the
physicians of fully staffed inpatient claims.  Edges are distinct
(beneficiary, provider) and (provider, physician) pairs between existing nodes.
Ego networks and k-hop expansion are iterative joins over the edge table;
every hop is written to the session's checkpoint folder so the lineage stays
one hop long and a lost executor recomputes only the last hop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.operators.ranking import row_ranks
from claimscope.operators.reshape import long_form
from claimscope.plans.sql import BENES_SQL, INPATIENT_SQL
from claimscope.session import checkpoint_root, work_dir
from claimscope.sources.claims import beneficiaries, claim_rows, labelled_providers
from claimscope.sources.tables import PHYSICIAN_COLUMNS, PHYSICIAN_ROLES

# Node group names of the two node-table layouts.
GROUPS_LONG = {"bene": "Beneficiary", "fraud": "Provider_Fraud", "nonfraud": "Provider_NonFraud", "physician": "Physician"}
GROUPS_SHORT = {"bene": "bene", "fraud": "fraud", "nonfraud": "nonfraud", "physician": "physician"}


def _inpatient(spark: SparkSession, base_dir: str, cols: Sequence[str]) -> DataFrame:
    return claim_rows(spark, base_dir, ["ClaimID", *cols], outpatient=False)


def node_table(spark: SparkSession, base_dir: str, names: dict[str, str] = GROUPS_SHORT) -> DataFrame:
    """Distinct node labels with their group: beneficiaries, labelled providers, fully staffed physicians."""
    benes = beneficiaries(spark, base_dir, ["BeneID"]).select(F.col("BeneID").alias("label"), F.lit(names["bene"]).alias("node_group"))
    provs = labelled_providers(spark, base_dir).select(
        F.col("Provider").alias("label"),
        F.when(F.col("label") == 1, F.lit(names["fraud"])).otherwise(F.lit(names["nonfraud"])).alias("node_group"),
    )
    staffed = _inpatient(spark, base_dir, PHYSICIAN_COLUMNS).na.drop(subset=PHYSICIAN_COLUMNS)
    phys = (
        long_form(staffed, [], PHYSICIAN_COLUMNS, "role", "label", keep_nulls=False)
        .select("label", F.lit(names["physician"]).alias("node_group"))
        .distinct()
    )
    return benes.unionByName(provs).unionByName(phys).distinct()


def graph_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node table with a unique bigint id per node (ids follow the label order)."""
    nodes = node_table(spark, base_dir, GROUPS_LONG)
    return row_ranks(nodes, ["label", "node_group"], rank_col="id").select("label", "node_group", F.col("id").cast("bigint"))


def _nodes_sql(names: dict[str, str]) -> str:
    return f"""
SELECT DISTINCT label, node_group FROM (
  SELECT BeneID AS label, '{names['bene']}' AS node_group FROM beneficiaries
  UNION ALL SELECT Provider, CASE WHEN PotentialFraud = 'Yes' THEN '{names['fraud']}' ELSE '{names['nonfraud']}' END FROM provider_labels
  UNION ALL SELECT p, '{names['physician']}' FROM (
    SELECT unnest([AttendingPhysician, OperatingPhysician, OtherPhysician]) AS p FROM inpatient_claims
    WHERE AttendingPhysician IS NOT NULL AND OperatingPhysician IS NOT NULL AND OtherPhysician IS NOT NULL))
"""


GRAPH_NODES_SQL = f"""
SELECT label, node_group, row_number() OVER (ORDER BY label, node_group) AS id FROM ({_nodes_sql(GROUPS_LONG)})
"""


def graph_edges_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beneficiary-to-provider pairs of inpatient claims weighted by their number of claims."""
    c = _inpatient(spark, base_dir, ["BeneID", "Provider"])
    return c.groupBy("BeneID", "Provider").agg(F.count(F.lit(1)).alias("weight"))


GRAPH_EDGES_WEIGHTED_SQL = f"SELECT BeneID, Provider, count(DISTINCT ClaimID) AS weight FROM ({INPATIENT_SQL}) GROUP BY 1, 2"


def _provider_physician_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _inpatient(spark, base_dir, ["Provider", *PHYSICIAN_COLUMNS])
    return long_form(c, ["ClaimID", "Provider"], PHYSICIAN_COLUMNS, "role", "physician", labels=PHYSICIAN_ROLES, keep_nulls=False)


def graph_edges_phys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct provider-physician pairs of inpatient claims with their roles and claims."""
    lf = _provider_physician_rows(spark, base_dir)
    return lf.groupBy("Provider", "physician").agg(
        F.count_distinct("role").cast("int").alias("roles"), F.count_distinct("ClaimID").alias("claims")
    )


_PP_SQL = f"""
SELECT ClaimID, Provider, role, physician FROM (
  {" UNION ALL ".join(f"SELECT ClaimID, Provider, '{r}' AS role, {p} AS physician FROM ({INPATIENT_SQL})" for r, p in zip(PHYSICIAN_ROLES, PHYSICIAN_COLUMNS))})
WHERE physician IS NOT NULL
"""
GRAPH_EDGES_PHYS_SQL = f"""
SELECT Provider, physician, CAST(count(DISTINCT role) AS INTEGER) AS roles, count(DISTINCT ClaimID) AS claims
FROM ({_PP_SQL}) GROUP BY 1, 2
"""


def network_edges(spark: SparkSession, base_dir: str, nodes: DataFrame | None = None) -> DataFrame:
    """Distinct edges between existing nodes with both groups and the number of claims carrying each pair."""
    nodes = node_table(spark, base_dir) if nodes is None else nodes
    bp = _inpatient(spark, base_dir, ["BeneID", "Provider"]).select("ClaimID", F.col("BeneID").alias("src"), F.col("Provider").alias("dst"))
    pp = _provider_physician_rows(spark, base_dir).select("ClaimID", F.col("Provider").alias("src"), F.col("physician").alias("dst"))
    pairs = bp.unionByName(pp).groupBy("src", "dst").agg(F.count_distinct("ClaimID").alias("claims"))
    s = nodes.select(F.col("label").alias("src"), F.col("node_group").alias("src_group"))
    d = nodes.select(F.col("label").alias("dst"), F.col("node_group").alias("dst_group"))
    return pairs.join(s, "src").join(d, "dst").select("src", "dst", "src_group", "dst_group", "claims")


def provider_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claims network: distinct edges between existing nodes, with node groups and claim counts."""
    return network_edges(spark, base_dir)


_NET_BODY = f"""
n AS ({_nodes_sql(GROUPS_SHORT)}),
p AS (SELECT ClaimID, BeneID AS src, Provider AS dst FROM ({INPATIENT_SQL})
      UNION SELECT ClaimID, Provider, physician FROM ({_PP_SQL})),
e AS (SELECT src, dst, count(DISTINCT ClaimID) AS claims FROM p GROUP BY 1, 2),
net AS (SELECT e.src, e.dst, a.node_group AS src_group, b.node_group AS dst_group, e.claims
        FROM e JOIN n a ON e.src = a.label JOIN n b ON e.dst = b.label)
"""
PROVIDER_NETWORK_SQL = f"WITH {_NET_BODY} SELECT * FROM net"


def default_seeds(spark: SparkSession, base_dir: str, k: int = 2) -> list[str]:
    """The ``k`` labelled providers with the most inpatient claims (ties by id), as a bounded seed list."""
    c = _inpatient(spark, base_dir, ["Provider"]).join(labelled_providers(spark, base_dir).select("Provider"), "Provider", "left_semi")
    top = c.groupBy("Provider").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "Provider").limit(k)
    return [r["Provider"] for r in top.collect()]


def graph_ego(spark: SparkSession, base_dir: str, seeds: Sequence[str] | None = None) -> DataFrame:
    """Every network edge touching a seed provider, with both node groups."""
    seeds = list(seeds) if seeds is not None else default_seeds(spark, base_dir)
    e = network_edges(spark, base_dir)
    return e.where(F.col("src").isin(seeds) | F.col("dst").isin(seeds)).select("src", "dst", "src_group", "dst_group")


_SEEDS_SQL = f"""
seeds AS (SELECT c.Provider AS label FROM ({INPATIENT_SQL}) c JOIN provider_labels l ON c.Provider = l.Provider
          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2)
"""
GRAPH_EGO_SQL = f"""
WITH {_NET_BODY}, {_SEEDS_SQL}
SELECT src, dst, src_group, dst_group FROM net WHERE src IN (SELECT label FROM seeds) OR dst IN (SELECT label FROM seeds)
"""


def graph_khop(spark: SparkSession, base_dir: str, seeds: Sequence[str] | None = None, k: int = 2) -> DataFrame:
    """Nodes reached from the seeds within ``k`` undirected hops, with the first hop that reaches each.

    Breadth-first expansion as joins: the frontier joins the adjacency, nodes
    already reached are removed by an anti join, and the reached set is
    checkpointed after every hop.  Stops early when a hop adds nothing.
    """
    seeds = list(seeds) if seeds is not None else default_seeds(spark, base_dir)
    checkpoint_root(spark)
    nodes = node_table(spark, base_dir)
    e = network_edges(spark, base_dir, nodes).select("src", "dst")
    adj = e.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        e.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    ).distinct().checkpoint()
    reached = nodes.where(F.col("label").isin(seeds)).select("label", F.lit(0).alias("hop")).checkpoint()
    frontier = reached.select("label")
    for h in range(1, k + 1):
        nxt = (
            frontier.join(adj, frontier["label"] == adj["a"])
            .select(F.col("b").alias("label"))
            .distinct()
            .join(reached.select("label"), "label", "left_anti")
        )
        nxt = nxt.select("label", F.lit(h).alias("hop")).checkpoint()
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt.select("label")
    return reached.join(nodes, "label").select("label", "node_group", F.col("hop").cast("int"))


GRAPH_KHOP_SQL = f"""
WITH {_NET_BODY}, {_SEEDS_SQL},
adj AS (SELECT src AS a, dst AS b FROM net UNION SELECT dst, src FROM net),
h0 AS (SELECT label, 0 AS hop FROM n WHERE label IN (SELECT label FROM seeds)),
h1 AS (SELECT DISTINCT adj.b AS label, 1 AS hop FROM h0 JOIN adj ON h0.label = adj.a WHERE adj.b NOT IN (SELECT label FROM h0)),
h2 AS (SELECT DISTINCT adj.b AS label, 2 AS hop FROM h1 JOIN adj ON h1.label = adj.a
       WHERE adj.b NOT IN (SELECT label FROM h0) AND adj.b NOT IN (SELECT label FROM h1)),
r AS (SELECT * FROM h0 UNION ALL SELECT * FROM h1 UNION ALL SELECT * FROM h2)
SELECT r.label, n.node_group, CAST(r.hop AS INTEGER) AS hop FROM r JOIN n ON r.label = n.label
"""


def sampled_hops(edges: DataFrame, seeds: DataFrame, hops: int = 2, fanout: int = 10, seed: int = 100) -> DataFrame:
    """``hop, node, neighbour, degree``: neighbours that nodes pick at random, starting from ``seeds`` (column ``node``).

    ``edges`` (``src, dst``) are taken as undirected, and repeats as one. A node picks up to
    ``fanout`` neighbours, once, at the hop after the one that first reached it. The picks
    are the neighbours with the smallest hashes, so each partition sends on only its own
    smallest ones and a hub costs no more than other nodes.
    """
    checkpoint_root(edges.sparkSession)
    ways = edges.select(F.col("src").alias("node"), F.col("dst").alias("neighbour"))
    ways = ways.union(ways.select("neighbour", "node")).distinct().checkpoint()
    frontier = seeds.select("node").distinct().join(ways, "node", "left_semi").checkpoint()
    reached, picks = frontier, None
    order = Window.partitionBy("node").orderBy(F.xxhash64(F.lit(seed), "node", "neighbour"), "neighbour")
    for hop in range(1, hops + 1):
        near = ways.join(frontier, "node", "left_semi")
        chosen = near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= fanout).drop("_place")
        degrees = near.groupBy("node").agg(F.count("*").alias("degree"))
        new = chosen.join(degrees, "node").select(F.lit(hop).alias("hop"), "node", "neighbour", "degree").checkpoint()
        picks = new if picks is None else picks.union(new)
        frontier = new.select(F.col("neighbour").alias("node")).distinct().join(reached, "node", "left_anti").checkpoint()
        reached = reached.union(frontier)
    return picks


def graph_sampled_hops(spark: SparkSession, base_dir: str, seeds: Sequence[str] | None = None, hops: int = 2, fanout: int = 10, seed: int = 100) -> DataFrame:
    """The claims network around seed providers over a few random neighbours of each node."""
    seeds = list(seeds) if seeds is not None else default_seeds(spark, base_dir)
    start = spark.createDataFrame([(s,) for s in seeds], "node string")
    return sampled_hops(network_edges(spark, base_dir), start, hops, fanout, seed)


def physicians_per_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of the number of distinct physicians per provider (inpatient claims; 0 counted)."""
    c = _inpatient(spark, base_dir, ["Provider", *PHYSICIAN_COLUMNS])
    lf = long_form(c, ["Provider"], PHYSICIAN_COLUMNS, "role", "physician")
    per = lf.groupBy("Provider").agg(F.count_distinct("physician").alias("physicians"))
    return per.groupBy("physicians").agg(F.count(F.lit(1)).alias("providers"))


PHYSICIANS_PER_PROVIDER_SQL = f"""
WITH c AS ({INPATIENT_SQL}),
l AS (SELECT Provider, AttendingPhysician AS p FROM c UNION ALL SELECT Provider, OperatingPhysician FROM c
      UNION ALL SELECT Provider, OtherPhysician FROM c),
per AS (SELECT Provider, count(DISTINCT p) AS physicians FROM l GROUP BY 1)
SELECT physicians, count(*) AS providers FROM per GROUP BY 1
"""

TAIL_CUTS = {"bene": 0, "provider": 20, "physician": 10}


def degree_tail(spark: SparkSession, base_dir: str, cuts: dict[str, int] = TAIL_CUTS) -> DataFrame:
    """Beneficiaries, providers and physicians with many inpatient claims and their share within their kind."""
    c = _inpatient(spark, base_dir, ["BeneID", "Provider", *PHYSICIAN_COLUMNS])
    ent = long_form(
        c, [], ["BeneID", "Provider", *PHYSICIAN_COLUMNS], "kind", "entity", labels=["bene", "provider", "physician", "physician", "physician"], keep_nulls=False
    )
    counts = ent.groupBy("kind", "entity").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("kind").agg(F.sum("n").alias("_t"))
    cut = F.create_map(*[x for k, v in cuts.items() for x in (F.lit(k), F.lit(v))])
    return (
        counts.join(totals, "kind")
        .where(F.col("n") > cut[F.col("kind")])
        .select("kind", "entity", "n", (F.col("n") / F.col("_t")).alias("freq"))
    )


DEGREE_TAIL_SQL = f"""
WITH c AS ({INPATIENT_SQL}),
l AS (SELECT 'bene' AS kind, BeneID AS entity FROM c UNION ALL SELECT 'provider', Provider FROM c
      UNION ALL SELECT 'physician', AttendingPhysician FROM c UNION ALL SELECT 'physician', OperatingPhysician FROM c
      UNION ALL SELECT 'physician', OtherPhysician FROM c),
g AS (SELECT kind, entity, count(*) AS n FROM l WHERE entity IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, n / sum(n) OVER (PARTITION BY kind) AS freq FROM g)
SELECT kind, entity, n, freq FROM t
WHERE n > CASE kind WHEN 'bene' THEN 0 WHEN 'provider' THEN 20 ELSE 10 END
"""


#: Providers of one physician that a join task pairs with the others at once.
PAIRED_PROVIDERS = 1000


def shared_physician_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered provider pairs that use common physicians, with the number of physicians shared."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", *PHYSICIAN_COLUMNS])
    return provider_pairs(long_form(c, ["Provider"], PHYSICIAN_COLUMNS, "role", "physician", keep_nulls=False).select("Provider", "physician").distinct())


def provider_pairs(use: DataFrame, size: int = PAIRED_PROVIDERS) -> DataFrame:
    """Pairs of providers with a common physician, from distinct ``Provider, physician`` rows.

    The providers of a busy physician are dealt into buckets of about ``size``. Each
    bucket meets all providers of that physician, in a join group of its own.
    """
    buckets = use.groupBy("physician").agg(F.ceil(F.count("*") / size).cast("int").alias("buckets"))
    use = use.join(buckets, "physician")
    a = use.select(F.col("Provider").alias("provider_a"), "physician", F.pmod(F.xxhash64("Provider"), "buckets").cast("int").alias("bucket"))
    b = use.select(F.col("Provider").alias("provider_b"), "physician", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))
    pairs = a.join(b, ["physician", "bucket"]).where(F.col("provider_a") < F.col("provider_b"))
    return pairs.groupBy("provider_a", "provider_b").agg(F.count(F.lit(1)).alias("shared"))


SHARED_PHYSICIAN_PROVIDERS_SQL = """
WITH c AS (SELECT DISTINCT Provider, AttendingPhysician, OperatingPhysician, OtherPhysician FROM inpatient_claims
           UNION SELECT DISTINCT Provider, AttendingPhysician, OperatingPhysician, OtherPhysician FROM outpatient_claims),
u AS (SELECT DISTINCT Provider, p FROM (SELECT Provider, unnest([AttendingPhysician, OperatingPhysician, OtherPhysician]) AS p FROM c)
      WHERE p IS NOT NULL)
SELECT a.Provider AS provider_a, b.Provider AS provider_b, count(*) AS shared
FROM u a JOIN u b ON a.p = b.p AND a.Provider < b.Provider GROUP BY 1, 2
"""

#: Share of exposure that is passed on at each link, and the relative change at which it counts as settled.
PASSED_ON, SETTLED = 0.85, 1e-5


def fraud_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely shared patients and physicians tie each provider to known fraud providers.

    A random walk starts at fraud providers, follows links by their number of claims and
    returns to the start with a chance of 15% at each step; ``exposure`` is the share of
    time that it spends at a provider.
    """
    claims = claim_rows(spark, base_dir, ["Provider", "BeneID", *PHYSICIAN_COLUMNS])
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    providers = claims.select("Provider").distinct().join(labels, "Provider", "left")
    return settled_exposure(providers, claims)


def settled_exposure(providers: DataFrame, claims: DataFrame) -> DataFrame:
    """``providers`` with their exposure over the network of ``claims``.

    Two steps lead from providers over patients and physicians back to providers, so only
    these are kept between rounds. That double step has eigenvalues from 0 to 0.85 squared,
    which lets Chebyshev weights of the last two rounds settle it in about half the rounds.
    Every round is written to shared storage.
    """
    spark = claims.sparkSession

    def saved(df: DataFrame) -> DataFrame:
        path = work_dir(spark, "exposure")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    ends = F.array(F.struct(F.lit("b").alias("kind"), F.col("BeneID").alias("id")), *[F.struct(F.lit("p").alias("kind"), F.col(c).alias("id")) for c in PHYSICIAN_COLUMNS])
    links = claims.select("Provider", F.explode(F.array_distinct(ends)).alias("end")).select("Provider", "end.*").filter("id is not null")
    links = saved(links.groupBy("Provider", "kind", "id").agg(F.count("*").cast("double").alias("weight")))
    of_provider = links.groupBy("Provider").agg(F.sum("weight").alias("out"))
    of_end = links.groupBy("kind", "id").agg(F.sum("weight").alias("back"))
    links = saved(links.join(of_provider, "Provider").join(of_end, ["kind", "id"]).select("Provider", "kind", "id", (F.col("weight") / F.col("out")).alias("out"), (F.col("weight") / F.col("back")).alias("back")))

    fraud = F.coalesce(F.col("PotentialFraud") == "Yes", F.lit(False))
    known = max(providers.filter(fraud).count(), 1)
    state = saved(providers.select("*", F.when(fraud, (1 - PASSED_ON) / known).otherwise(0.0).alias("start"), F.lit(0.0).alias("before"), F.lit(0.0).alias("exposure")))
    top = PASSED_ON**2
    step, spread, blend = 2 / (2 - top), top / (2 - top), 1.0
    first = True
    while True:
        at_ends = links.join(state.filter("exposure <> 0").select("Provider", "exposure"), "Provider").groupBy("kind", "id").agg(F.sum(F.col("exposure") * F.col("out")).alias("held"))
        arrived = links.join(at_ends, ["kind", "id"]).groupBy("Provider").agg(F.sum(F.col("held") * F.col("back")).alias("arrived"))
        plain = F.col("start") + top * F.coalesce("arrived", F.lit(0.0))
        new = blend * (step * plain + (1 - step) * F.col("exposure")) + (1 - blend) * F.col("before")
        state = saved(state.join(arrived, "Provider", "left").select("Provider", "PotentialFraud", "start", F.col("exposure").alias("before"), new.alias("exposure")))
        change = state.filter("exposure <> 0").agg(F.max(F.abs(F.col("exposure") - F.col("before")) / F.abs("exposure"))).first()[0]
        if (change or 0.0) <= SETTLED:
            return state.select("Provider", "PotentialFraud", "exposure")
        blend = 1 / (1 - spread**2 / 2) if first else 1 / (1 - spread**2 * blend / 4)
        first = False
