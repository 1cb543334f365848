"""Jobs that keep a segmentation in use: publish it, train and score, compare with an older model.

Whatever a job writes goes to a folder of its own run and is published at the end (see
:mod:`cohortlens.operators.runs`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.geometry import nearest_centre_expr
from cohortlens.functions.personas import band_expr, persona_expr
from cohortlens.operators import insights as I
from cohortlens.operators import personas as P
from cohortlens.operators import profiles as PR
from cohortlens.operators import validation as V
from cohortlens.operators.exports import summary_rows, write_csv_folder, write_text_document
from cohortlens.operators.kmeans import ClusteringInputError, assign, kmeans_best_of
from cohortlens.operators.quantiles import percentiles_long
from cohortlens.operators.runs import Run
from cohortlens.operators.scoring import SegmentModel, load_saved
from cohortlens.operators.sweep import NoScoreError
from cohortlens.plans import segmentation as SEG
from cohortlens.plans.base import CustomerBase, build_base, customer_base
from cohortlens.plans.clustering import cluster_stability
from cohortlens.session import output_path_for
from cohortlens.sources.csv_drops import lay_out_files, scan_files
from cohortlens.sources.tables import SHOPPER_COLUMNS, nan_as_null, read_table


class NoAcceptedFileError(ValueError):
    """Every customer file was rejected."""


def _label(base: CustomerBase, centres: list[list[float]]) -> Column:
    """The nearest centre for a row of the cleaned table: no join with labels."""
    st = base.stats
    z = [(F.coalesce(F.col(c).cast("double"), F.lit(med).cast("double")) - F.lit(m)) / F.lit(s) for c, med, m, s in zip(st.columns, st.medians, st.means, st.sds, strict=True)]
    return nearest_centre_expr(z, centres)["cluster"]


def _persona(personas: dict[int, str], cluster: Column) -> Column:
    pairs = [F.lit(v) for pair in sorted(personas.items()) for v in pair]
    return F.try_element_at(F.create_map(*pairs), cluster) if pairs else F.lit(None).cast("string")


def segment_customer_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw customer CSV files to named segments: one row per distinct customer row of the accepted files.

    The lines of ``intake_lines`` are laid out as CSV files and read from there. Rejected files are listed with
    their reason; if no file is accepted, the job fails with the reasons. Customers that are equal in all
    five columns count once, so a file that was sent twice changes nothing.
    """
    run = Run(spark, out_dir or output_path_for(spark, "customer-files", base_dir))
    files_dir = run.path("files")
    files = lay_out_files(read_table(spark, base_dir, "intake_lines"), files_dir)
    verdicts, customers = scan_files(files_dir, files)
    run.write("quarantine", verdicts.where("status = 'rejected'"))
    if verdicts.where("status = 'accepted'").isEmpty():
        run.publish()
        reasons = verdicts.groupBy("reason").count().orderBy("reason").collect()
        raise NoAcceptedFileError("no customer file was accepted: " + (", ".join(f"{r['reason']} ({r['count']})" for r in reasons) or "there are none"))
    columns = ["customer_id", "genre", "age", "annual_income_k", "spending_score"]
    base = build_base(spark, customers.select(F.col("customer_id").alias("shopper_id"), *columns[1:]), base_dir)
    if base.n < 6:
        raise ClusteringInputError(f"five segments need at least six customers, found {base.n}")
    fit, labels = SEG.fixed_start_fit(base, 5)
    personas = SEG.model_of_fit(base, fit, labels).personas
    cluster = _label(base, fit.label_centres)
    rows = base.cleaned.select(F.col("shopper_id").alias("customer_id"), *columns[1:], cluster.alias("cluster"))
    found = run.write("customers", rows.withColumn("persona", _persona(personas, F.col("cluster"))))
    run.publish()
    base.release()
    return found


def segment_customers(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 5, seed: int = 42, n_init: int = 10) -> DataFrame:
    """The whole analysis with K-Means (k-means++ starts, best of ``n_init``); returns the labelled shoppers.

    Validates and cleans the table, standardizes income and spending, fits, and names segments by persona with
    the customers' quartiles. The run holds the labelled shoppers, profiles of personas and clusters, quality
    metrics, the stability of the fit over other seeds, segment comparison, feature separation, findings,
    narratives and the catalogue's recommendations.
    """
    base = customer_base(spark, base_dir)
    V.raise_first_failure(V.validate_table(base.raw))
    points, catalog = base.vectors(), read_table(spark, base_dir, "persona_catalog")
    fit = kmeans_best_of(points, k, seed, n_init)
    labels = assign(points, fit.centres).persist(StorageLevel.MEMORY_AND_DISK)
    model = SEG.model_of_fit(base, fit, labels)
    personas = spark.createDataFrame([(i, *model.centers_orig[i], p) for i, p in sorted(model.personas.items())], "cluster int, income double, spending double, persona string")
    run = Run(spark, out_dir or output_path_for(spark, "segmentation", base_dir))
    labelled = run.write("labelled_shoppers", labels.join(personas.select("cluster", "persona"), "cluster", "left").select("shopper_id", "cluster", "persona"))
    summary = run.write("persona_profiles", P.persona_profiles(base.cleaned, labels, personas))
    profiles = run.write("cluster_profiles", PR.cluster_profiles(base.cleaned, labels))
    run.write("metrics", SEG.score_candidates(base, labels.select(F.lit("kmeans").alias("config_id"), "shopper_id", "cluster"), {"kmeans": "kmeans"}, ["kmeans"]))
    run.write("stability", cluster_stability(spark, base_dir, k))
    run.write("segment_vs_overall", PR.segment_vs_overall(base.cleaned, labels))
    run.write("feature_separation", PR.feature_separation(base.cleaned, labels))
    run.write("insights", I.analytical_insights(profiles, personas, PR.pearson(base.cleaned, "annual_income_k", "spending_score")))
    run.write("narratives", I.cluster_narratives(profiles, personas, catalog))
    run.write("recommendations", P.persona_recommendations(summary, catalog))
    run.publish()
    labels.unpersist()
    return labelled


def publish_segmentation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the default segmentation in one run; one row per segment, with its narrative and headline flags.

    Written as CSV with a header: ``customers`` (every shopper with its segment), ``segments`` and
    ``comparison`` of candidate models; as text: ``narratives`` and ``report``.
    """
    base = customer_base(spark, base_dir)
    catalog = read_table(spark, base_dir, "persona_catalog")
    run = Run(spark, out_dir or output_path_for(spark, "published-segmentation", base_dir))
    _, labels, personas = SEG.fit_default_model(base, 5)
    summary = SEG.settled(P.persona_profiles(base.cleaned, labels, personas))
    profiles = SEG.settled(PR.cluster_profiles(base.cleaned, labels))
    narratives = SEG.settled(I.cluster_narratives(profiles, personas, catalog))

    customers = base.distinct.join(labels, "shopper_id").select(*SHOPPER_COLUMNS, F.col("cluster").alias("segment"))
    write_csv_folder(customers, run.path("customers"))
    write_csv_folder(summary_rows(summary, catalog), run.path("segments"))
    write_csv_folder(SEG.evaluation_suite_fixed_start(spark, base_dir), run.path("comparison"))
    write_text_document(I.document_lines(narratives), run.path("narratives"))
    best = SEG.elbow_curve_fixed_start(spark, base_dir).where("best").first()
    k, silhouette = (best["k"], best["silhouette"]) if best else (None, None)
    write_text_document(I.report_lines(k, silhouette, profiles, narratives), run.path("report"))

    head = I.headline(summary, personas).first()
    rows = summary.join(narratives.select("cluster", F.col("text").alias("narrative")), "cluster").select(
        "cluster", "persona", "customers", "percentage", "narrative",
        (F.col("cluster") == F.lit(head["largest_cluster"])).alias("is_largest"),
        (F.col("cluster") == F.lit(head["valuable_cluster"])).alias("is_most_valuable"),
    )
    found = run.write("headline", rows.coalesce(1))
    run.publish()
    return found


def train_best_k(spark: SparkSession, base_dir: str, store: str) -> SegmentModel:
    """Choose k by silhouette, train on all shoppers, save the model in ``store`` and return the saved copy."""
    best = SEG.elbow_curve_fixed_start(spark, base_dir).where("best").first()
    if best is None:
        raise NoScoreError("no number of segments has a silhouette")
    base = customer_base(spark, base_dir)
    fit, labels = SEG.fixed_start_candidates(base)[best["k"]]
    return load_saved(spark, store, SEG.model_of_fit(base, fit, labels, all_centres=True).save(spark, store))


def retrain_and_score_signups(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a model with the best number of segments, save it, and score every new sign-up with the saved copy.

    One row per accepted request; rejected ones go to ``quarantine`` with their problems.
    """
    root = out_dir or output_path_for(spark, "retrained", base_dir)
    model = train_best_k(spark, base_dir, f"{root}/models")
    run = Run(spark, root)
    checked = V.range_problems(nan_as_null(read_table(spark, base_dir, "signups").dropDuplicates(["request_id"])))
    run.write("quarantine", checked.where("not accepted").select("request_id", "shopper_id", "problems", "received_at"))
    scored = model.score(checked.where("accepted"), ["request_id"]).withColumn("k", F.lit(len(model.scaled_centers)))
    found = run.write("scored", scored.select("request_id", "k", "cluster", "distance", "persona"))
    run.publish()
    return found


def persona_migration(spark: SparkSession, base_dir: str, model_id: int = SEG.DEFAULT_MODEL_ID) -> DataFrame:
    """Shoppers per old persona (of a saved model) and new one (of a fresh fit), and their share of the old persona.

    Both personas are computed on the shopper's own row, so the only shuffle is of a few counts.
    """
    old = SEG.scoring_model(spark, base_dir, model_id)
    base = customer_base(spark, base_dir)
    fit, labels = SEG.fixed_start_fit(base, 5)
    new = SEG.model_of_fit(base, fit, labels)
    before = F.lit(None).cast("string")
    if old.usable():
        before = _persona(old.personas, nearest_centre_expr(old.z_exprs(), old.scaled_centers)["cluster"])
    after = _persona(new.personas, _label(base, fit.label_centres))
    pairs = base.cleaned.select(before.alias("old_persona"), after.alias("new_persona"))
    counts = pairs.groupBy("old_persona", "new_persona").agg(F.count("*").alias("customers"))
    everyone = F.sum("customers").over(Window.partitionBy("old_persona"))
    return counts.withColumn("share", F.col("customers") / everyone)


def update_customer_base(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the customer base up to date with the accepted sign-ups: new customers added, known ones corrected.

    Of each customer's sign-ups the one submitted last counts. The updated base is published when it is
    complete, so a stopped run leaves the previous one in use. Rejected sign-ups go to ``quarantine``.
    """
    run = Run(spark, out_dir or output_path_for(spark, "customer-base", base_dir))
    known = customer_base(spark, base_dir).cleaned
    checked = V.range_problems(nan_as_null(read_table(spark, base_dir, "signups").dropDuplicates(["request_id"])))
    run.write("quarantine", checked.where("not accepted").select("request_id", "shopper_id", "problems", "received_at"))
    values = ["genre", "age", "annual_income_k", "spending_score"]
    form = F.struct(*values, "submitted_at")
    last = checked.where("accepted and shopper_id is not null").groupBy("shopper_id").agg(F.max_by(form, F.struct("submitted_at", "request_id")).alias("form"))
    both = known.withColumn("known", F.lit(True)).join(last, "shopper_id", "full")
    new = {c: F.coalesce(F.col(f"form.{c}"), F.col(c)) for c in values}
    changed = F.lit(False)
    for c in values:
        changed = changed | ~new[c].eqNullSafe(F.col(c))
    change = F.when(F.col("known").isNull(), "added").when(changed, "updated").otherwise("unchanged")
    registered = F.when(F.col("known").isNull(), F.col("form.submitted_at")).otherwise(F.col("registered_at"))
    rows = both.select("shopper_id", *[new[c].alias(c) for c in values], "mall_code", registered.alias("registered_at"), change.alias("change"))
    found = run.write("shoppers", rows)
    run.publish()
    return found


def segment_each_mall(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_rounds: int = 300) -> DataFrame:
    """Segment every mall by itself, all malls in the same rounds; one row per mall and segment.

    Each mall has its own medians, means, deviations and breakpoints. Its rounds start at the centres of the
    whole group and end when they change no label. A round is one aggregate over the distinct values of
    all malls still moving, so a mall may hold any share of the rows. ``skipped`` lists malls that are too
    small or lack a value altogether; ``customers`` has each shopper's segment.
    """
    run = Run(spark, out_dir or output_path_for(spark, "mall-segments", base_dir))
    base = customer_base(spark, base_dir)
    values = ["annual_income_k", "spending_score"]
    fit, _ = SEG.fixed_start_fit(base, 5)
    shared = [[z * s + m for z, m, s in zip(c, base.stats.means, base.stats.sds, strict=True)] for c in fit.centres]

    sizes = base.cleaned.groupBy("mall_code").agg(F.count("*").alias("rows"), *[F.count(c).alias(f"n_{c}") for c in values])
    reason = F.when(F.col("rows") < 6, "fewer than six shoppers").when(F.col(f"n_{values[0]}") == 0, "no income").when(F.col(f"n_{values[1]}") == 0, "no spending score")
    sizes = sizes.select("mall_code", "rows", reason.alias("reason")).persist(StorageLevel.MEMORY_AND_DISK)
    run.write("skipped", sizes.where("reason is not null"))
    malls = sizes.where("reason is null").drop("reason")
    marks = percentiles_long(base.cleaned, values, [0.25, 0.5, 0.75], group_cols=["mall_code"])
    names = {(c, p): f"{n}_{q}" for c, n in zip(values, ("income", "spending"), strict=True) for p, q in ((0.25, "low"), (0.5, "mid"), (0.75, "high"))}
    marks = marks.groupBy("mall_code").agg(*[F.max(F.when((F.col("feature") == c) & (F.col("prob") == p), F.col("value"))).alias(n) for (c, p), n in names.items()])
    malls = malls.join(marks, "mall_code").checkpoint()
    # one mall may hold most rows, so these stay where they are and the few values of each mall go to them
    filled = base.cleaned.join(F.broadcast(malls.select("mall_code", "income_mid", "spending_mid")), "mall_code").select(
        "mall_code", "shopper_id", *[F.coalesce(F.col(c).cast("double"), F.col(f"{n}_mid")).alias(n) for c, n in zip(values, ("income", "spending"), strict=True)]
    )
    points = filled.groupBy("mall_code", "income", "spending").agg(F.count("*").alias("w")).persist(StorageLevel.MEMORY_AND_DISK)
    moments = filled.groupBy("mall_code").agg(*[f(n).alias(f"{n}_{k}") for n in ("income", "spending") for k, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    malls = malls.join(moments, "mall_code").withColumns({f"{n}_sd": F.when(F.col(f"{n}_sd") == 0, 1.0).otherwise(F.col(f"{n}_sd")) for n in ("income", "spending")})
    malls = malls.checkpoint()

    def scaled(x: Column | float, name: str) -> Column:
        x = x if isinstance(x, Column) else F.lit(float(x))
        return (x - F.col(f"{name}_mean")) / F.col(f"{name}_sd")

    start = F.array(*[F.array(scaled(i, "income"), scaled(s, "spending")) for i, s in shared])
    scales = [f"{n}_{k}" for n in ("income", "spending") for k in ("mean", "sd")]
    moving = malls.select("mall_code", *scales, start.alias("centres"), F.lit(None).cast("array<array<double>>").alias("before"))
    settled = None
    for number in range(max_rounds):
        moving = _mall_round(points, moving, scales).checkpoint()
        last = number == max_rounds - 1
        done = moving.where("changed = 0" if not last else "true").select("mall_code", F.col("before").alias("centres"))
        settled = done if settled is None else settled.unionByName(done)
        moving = moving.where("changed > 0").drop("changed")
        if last or moving.isEmpty():
            break
        if number % 20 == 19:
            settled = settled.checkpoint()
    labelled = filled.join(F.broadcast(malls.select("mall_code", *scales)), "mall_code").join(F.broadcast(settled), "mall_code")
    labelled = labelled.select("mall_code", "shopper_id", "income", "spending", _nearest("centres").alias("cluster"))
    labelled = run.write("labelled", labelled)

    means = labelled.groupBy("mall_code", "cluster").agg(F.count("*").alias("customers"), F.avg("income").alias("mean_income"), F.avg("spending").alias("mean_spending"))
    means = means.join(malls, "mall_code")
    bands = [band_expr(F.round(f"mean_{n}", 6), F.round(f"{n}_low", 6), F.round(f"{n}_high", 6)) for n in ("income", "spending")]
    share = (100 * F.col("customers") / F.col("rows")).alias("percentage")
    segments = run.write("segments", means.select("mall_code", "cluster", persona_expr(*bands).alias("persona"), "customers", share, "mean_income", "mean_spending"))
    run.write("customers", labelled.join(F.broadcast(segments.select("mall_code", "cluster", "persona")), ["mall_code", "cluster"]).select("mall_code", "shopper_id", "cluster", "persona"))
    run.publish()
    return segments


def _nearest(centres: str) -> Column:
    """The nearest of a row's own centres, the lowest number on a tie."""
    x, y = ((F.col(n) - F.col(f"{n}_mean")) / F.col(f"{n}_sd") for n in ("income", "spending"))
    apart = F.transform(centres, lambda c, i: F.struct(F.sqrt((x - c[0]) * (x - c[0]) + (y - c[1]) * (y - c[1])).alias("d"), i.alias("i")))
    return F.array_min(apart)["i"].cast("int")


def _mall_round(points: DataFrame, moving: DataFrame, scales: list[str]) -> DataFrame:
    """New centres of each mall, and how many rows changed their label since the round before (-1: first round)."""
    state = ["mall_code", *scales, "centres", "before"]
    rows = points.join(F.broadcast(moving), "mall_code")
    x, y = ((F.col(n) - F.col(f"{n}_mean")) / F.col(f"{n}_sd") for n in ("income", "spending"))
    rows = rows.select("mall_code", "w", x.alias("x"), y.alias("y"), _nearest("centres").alias("now"), F.when(F.col("before").isNotNull(), _nearest("before")).alias("then"))
    sums = rows.groupBy("mall_code", "now").agg(F.sum("w").alias("n"), *[F.sum(F.col("w") * F.col(c)).alias(c) for c in "xy"], F.sum(F.when(F.col("then") != F.col("now"), F.col("w")).otherwise(0)).alias("changed"))
    sums = sums.groupBy("mall_code").agg(F.map_from_entries(F.collect_list(F.struct("now", F.array(F.col("x") / F.col("n"), F.col("y") / F.col("n"))))).alias("means"), F.sum("changed").alias("changed"))
    new = F.transform("centres", lambda c, i: F.coalesce(F.try_element_at(F.col("means"), i.cast("int")), c))
    changed = F.when(F.col("before").isNull(), F.lit(1)).otherwise(F.col("changed"))
    joined = moving.select(*state).join(sums, "mall_code")
    return joined.select("mall_code", *scales, new.alias("centres"), F.col("centres").alias("before"), changed.alias("changed"))
