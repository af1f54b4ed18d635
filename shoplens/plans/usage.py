"""App-usage jobs: catalogue matching, labelled usage, usage distributions, and the
attribute (owner sex) model chain: documents -> TF-IDF -> linear classifiers -> scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LinearSVCModel,
                                       LogisticRegression)
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import count_ones, format_decimal, hash_split
from shoplens.operators.ml import bad_cases, binary_metrics, margin
from shoplens.operators.relational import dense_index
from shoplens.plans.outputs import run_dir, sub, write_parquet
from shoplens.session import path_exists
from shoplens.sources.tables import read_table
from shoplens.sources.text import parse_sparse_line, read_libsvm

LABEL_CODES = {"MALE": 0, "FEMALE": 1}


def app_catalog_match(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Lower-cased catalogue entries whose package or app name occurs in the usage data
    (case-insensitive, no trimming), de-duplicated; written as one file."""
    out = run_dir(spark, out_dir, "app_catalog_match")
    cat = read_table(spark, base, "app_catalog").select(
        *[F.lower(c).alias(c) for c in ["pkg", "app_name", "app_type", "tag"]])
    usage = read_table(spark, base, "app_usage")
    pkgs = usage.select(F.lower("pkg").alias("pkg")).where(F.col("pkg") != "").distinct()
    names = usage.select(F.lower("app_name").alias("app_name")).where(F.col("app_name") != "").distinct()
    matched = (cat.join(pkgs, "pkg", "left_semi")
               .unionByName(cat.join(names, "app_name", "left_semi")).distinct())
    saved = write_parquet(matched, sub(out, "table"))
    (saved.select(F.concat_ws("~", "pkg", "app_name", "app_type", "tag").alias("value"))
     .repartition(1).write.mode("overwrite").text(sub(out, "lines")))
    return saved


APP_CATALOG_MATCH_SQL = """
with c as (select distinct lower(pkg) as pkg, lower(app_name) as app_name, lower(app_type) as app_type,
                           lower(tag) as tag from app_catalog)
select * from c where pkg in (select lower(pkg) from app_usage where pkg <> '')
   or app_name in (select lower(app_name) from app_usage where app_name <> '')
"""


def labelled_usage(spark: SparkSession, base: str) -> DataFrame:
    """Usage rows matched to the catalogue (lower-cased pkg) and to every known sex label of
    the device's imei; rows without active days are dropped."""
    cat = read_table(spark, base, "app_catalog").select(
        F.col("pkg").alias("cat_pkg"), F.col("app_name").alias("cat_name"))
    labels = (read_table(spark, base, "device_labels").where(F.col("sex") != "UNKNOWN")
              .select("imei", "sex").distinct())
    usage = (read_table(spark, base, "app_usage")
             .withColumn("use_days", count_ones(F.col("bin")))
             .where(F.col("use_days") > 0))
    joined = usage.join(cat, F.lower(usage["pkg"]) == cat["cat_pkg"])
    return joined.join(labels, "imei").select(
        "uid", "imei", F.col("cat_name").alias("app_name"), "dt", "col_days", "use_days", "sex")


LABELLED_USAGE_SQL = """
select u.uid, u.imei, c.app_name, u.dt, u.col_days,
       cast(length(u.bin) - length(replace(u.bin, '1', '')) as int) as use_days, l.sex
from app_usage u join app_catalog c on lower(u.pkg) = c.pkg
join (select distinct imei, sex from device_labels where sex <> 'UNKNOWN') l on u.imei = l.imei
where length(u.bin) - length(replace(u.bin, '1', '')) > 0
"""


def label_usage(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The labelled usage table, written for the later stages."""
    out = run_dir(spark, out_dir, "label_usage")
    return write_parquet(labelled_usage(spark, base), sub(out, "table"))


LABEL_USAGE_SQL = LABELLED_USAGE_SQL


def type_features(spark: SparkSession, base: str, score_limit: float = 30.0, min_f: int = 2,
                  max_f: int = 9, out_dir: str | None = None) -> DataFrame:
    """Per labelled device: summed use ratios per app type as sparse 'label index:value'
    training lines (types numbered from 1 in text order; at most four fraction digits)."""
    out = run_dir(spark, out_dir, "type_features")
    cat = read_table(spark, base, "app_catalog")
    types = dense_index(cat.where(F.col("app_type") != "").select("app_type"), "app_type", "ix")
    typed = cat.select(F.col("pkg").alias("cat_pkg"), "app_type").join(types, "app_type")
    labels = (read_table(spark, base, "device_labels").where(F.col("sex").isin(*LABEL_CODES))
              .select("imei", F.when(F.col("sex") == "MALE", 0).otherwise(1).alias("label")).distinct())
    usage = (read_table(spark, base, "app_usage").withColumn("use_days", count_ones(F.col("bin")))
             .where(F.col("use_days") > 0))
    rows = (usage.join(typed, F.lower(usage["pkg"]) == typed["cat_pkg"]).join(labels, "imei")
            .select("imei", "label", (F.col("ix") + 1).alias("ix"),
                    (F.col("use_days") / F.col("col_days")).alias("r")))
    per_type = (rows.groupBy("imei", "label", "ix").agg(F.sum("r").alias("score"))
                .where(F.col("score") <= score_limit))
    lines = (per_type.groupBy("imei", "label")
             .agg(F.array_sort(F.collect_list(F.struct("ix", "score"))).alias("f"))
             .where(F.size("f").between(min_f, max_f))
             .select("imei", "label", F.size("f").alias("n_types"),
                     F.concat_ws(" ", F.col("label").cast("string"), F.concat_ws(" ", F.transform(
                         "f", lambda p: F.concat(p["ix"].cast("string"), F.lit(":"),
                                                 format_decimal(p["score"], 4, grouping=False)))))
                     .alias("line")))
    saved = write_parquet(lines, sub(out, "table"))
    saved.select(F.col("line").alias("value")).write.mode("overwrite").text(sub(out, "lines"))
    return saved


def usage_type_tree(spark: SparkSession, base: str, max_depth: int = 5, bins: int = 32,
                    out_dir: str | None = None) -> DataFrame:
    """A decision tree (gini) that predicts the owner's sex from the sparse usage lines, and its
    score for every line: the share of label 1 among the training rows of the same leaf.

    The lines are written by :func:`type_features` and read back as sparse rows."""
    out = run_dir(spark, out_dir, "usage_type_tree")
    lines = type_features(spark, base, out_dir=sub(out, "features")).select(
        "imei", "label", "line", hash_split(F.col("imei")).alias("split"))
    lines.where("split = 'train'").select("line").write.mode("overwrite").text(sub(out, "train"))
    n_types = read_table(spark, base, "app_catalog").select("app_type").distinct().count()
    tree = DecisionTreeClassifier(maxDepth=max_depth, maxBins=bins, seed=3).fit(
        read_libsvm(spark, sub(out, "train"), n_types))
    tree.write().overwrite().save(sub(out, "tree"))
    parsed = parse_sparse_line(F.col("line"))
    dense = F.transform(F.sequence(F.lit(1), F.lit(n_types)), lambda i: F.coalesce(
        F.get(parsed["values"], F.array_position(parsed["indices"], i).cast("int") - 1), F.lit(0.0)))
    scored = tree.transform(lines.withColumn("features", array_to_vector(dense)))
    score = vector_to_array("probability")[1]
    saved = write_parquet(scored.select("imei", "label", "split", score.alias("score"),
                                        (score > 0.5).cast("int").alias("prediction")), sub(out, "scores"))
    (saved.where("split = 'test'").agg(F.avg((F.col("prediction") != F.col("label")).cast("double"))
                                       .alias("test_error")).write.mode("overwrite").parquet(sub(out, "metrics")))
    return saved


def app_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Per app: distinct labelled users, and those labelled male and female."""
    u = labelled_usage(spark, base)
    # one row per (app, user) with label flags, then plain sums: partial aggregation at both
    # steps, so a popular app is combined map-side
    per_user = u.groupBy("app_name", "uid").agg(
        F.max((F.col("sex") == "MALE").cast("int")).alias("m"),
        F.max((F.col("sex") == "FEMALE").cast("int")).alias("f"))
    return per_user.groupBy("app_name").agg(
        F.count("*").alias("n_users"), F.sum("m").cast("bigint").alias("n_male"),
        F.sum("f").cast("bigint").alias("n_female"))


APP_POPULARITY_SQL = f"""
select app_name, count(distinct uid) as n_users,
       count(distinct case when sex = 'MALE' then uid end) as n_male,
       count(distinct case when sex = 'FEMALE' then uid end) as n_female
from ({LABELLED_USAGE_SQL}) group by app_name
"""


def apps_per_user_hist(spark: SparkSession, base: str) -> DataFrame:
    """How many labelled users use each number of distinct apps."""
    u = labelled_usage(spark, base)
    per_user = u.groupBy("uid").agg(F.count_distinct("app_name").alias("n_apps"))
    return per_user.groupBy("n_apps").agg(F.count("*").alias("n_users"))


APPS_PER_USER_HIST_SQL = f"""
select n_apps, count(*) as n_users
from (select uid, count(distinct app_name) as n_apps from ({LABELLED_USAGE_SQL}) group by uid)
group by n_apps
"""


def app_count_outliers(spark: SparkSession, base: str, low: int = 3, high: int = 80) -> DataFrame:
    """Labelled users with at most ``low`` or at least ``high`` distinct apps."""
    u = labelled_usage(spark, base)
    per_user = u.groupBy("uid").agg(F.array_sort(F.collect_set("app_name")).alias("a"))
    return (per_user.select("uid", F.size("a").cast("bigint").alias("n_apps"),
                            F.concat_ws(":", "a").alias("apps"))
            .where((F.col("n_apps") <= low) | (F.col("n_apps") >= high)))


APP_COUNT_OUTLIERS_SQL = f"""
select uid, count(distinct app_name) as n_apps, string_agg(distinct app_name, ':' order by app_name) as apps
from ({LABELLED_USAGE_SQL}) group by uid
having count(distinct app_name) <= 3 or count(distinct app_name) >= 80
"""


# least common multiple of 1..30: every per-app ratio u / c with c in 1..30 is an exact
# integer multiple of 1 / LCM, so mean-of-ratio buckets can be computed without rounding
RATIO_LCM = 2329089562800


def usage_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Histograms of per-user usage frequency: mean of per-app ratios and ratio of sums.

    Both buckets floor(100 x + 0.5) are computed exactly in integers (exact .5 ties are
    common); a collection length outside 1..30 falls back to double arithmetic.
    """
    u = labelled_usage(spark, base).where(F.col("col_days") >= F.col("use_days"))
    latest = (u.groupBy("uid", "app_name")
              .agg(F.max(F.struct("dt", "use_days", "col_days")).alias("b"))
              .select("uid", F.col("b.use_days").alias("u"), F.col("b.col_days").alias("c")))
    exact = (F.lit(RATIO_LCM) % F.col("c")) == 0
    scaled = (F.col("u").cast("decimal(38,0)") * (F.lit(RATIO_LCM) / F.col("c")).cast("decimal(38,0)"))
    per_user = latest.groupBy("uid").agg(
        F.avg(F.col("u") / F.col("c")).alias("m"), F.sum(scaled).alias("sn"),
        F.count("*").alias("k"), F.min(exact).alias("exact"),
        F.sum("u").alias("su"), F.sum("c").alias("sc"))
    lk = F.lit(RATIO_LCM).cast("decimal(38,0)") * F.col("k")
    exact_bucket = F.floor((F.col("sn") * 200 + lk) / (lk * 2))
    mean = per_user.select(F.lit("mean_of_ratios").alias("definition"),
                           F.when(F.col("exact"), exact_bucket)
                           .otherwise(F.floor(F.col("m") * 100 + 0.5)).cast("int").alias("bucket"))
    ratio = per_user.select(F.lit("ratio_of_sums").alias("definition"),
                            F.floor((F.col("su") * 200 + F.col("sc")) / (F.col("sc") * 2))
                            .cast("int").alias("bucket"))
    return (mean.unionByName(ratio).groupBy("definition", "bucket")
            .agg(F.count("*").alias("n_users")))


USAGE_HISTOGRAMS_SQL = f"""
with l as (select uid, app_name, arg_max(use_days, struct_pack(d := dt, u := use_days, c := col_days)) as u,
                  arg_max(col_days, struct_pack(d := dt, u := use_days, c := col_days)) as c
           from ({LABELLED_USAGE_SQL}) where col_days >= use_days group by uid, app_name),
p as (select uid, sum(cast(u as hugeint) * ({RATIO_LCM} // c)) as sn, count(*) as k,
             sum(u) as su, sum(c) as sc from l group by uid)
select 'mean_of_ratios' as definition,
       cast((200 * sn + {RATIO_LCM} * k) // (2 * {RATIO_LCM} * k) as int) as bucket, count(*) as n_users
from p group by all
union all
select 'ratio_of_sums', cast((200 * su + sc) // (2 * sc) as int), count(*) from p group by all
"""


# --- attribute model chain --------------------------------------------------------------------

def attribute_documents(spark: SparkSession, base: str, min_apps: int | None = 3,
                        max_apps: int = 80) -> DataFrame:
    """Per labelled imei (one label only): sorted distinct app names, label (male 0, female
    1), kept when the number of apps lies in [min_apps, max_apps], and the md5 70/30 split."""
    u = labelled_usage(spark, base).where(F.col("sex").isin(*LABEL_CODES))
    u = u.withColumn("label", F.when(F.col("sex") == "MALE", 0).otherwise(1))
    docs = (u.groupBy("imei")
            .agg(F.min("label").alias("label"), F.max("label").alias("_hi"),
                 F.array_sort(F.collect_set("app_name")).alias("apps"))
            .where(F.col("label") == F.col("_hi")).drop("_hi"))
    n = F.size("apps")
    cond = n <= max_apps if min_apps is None else n.between(min_apps, max_apps)
    return docs.where(cond).select("imei", "label", n.alias("n_apps"), "apps",
                                   hash_split(F.col("imei")).alias("split"))


ATTRIBUTE_DOCUMENTS_SQL = f"""
select imei, min(label) as label, cast(count(distinct app_name) as int) as n_apps,
       list_sort(list_distinct(list(app_name))) as apps,
       case when (('0x' || substr(md5(imei), 1, 10))::bigint % 2147483647) % 100 < 70
            then 'train' else 'test' end as split
from (select *, case when sex = 'MALE' then 0 else 1 end as label from ({LABELLED_USAGE_SQL})
      where sex in ('MALE', 'FEMALE'))
group by imei having min(label) = max(label) and count(distinct app_name) between 3 and 80
"""


def attribute_filters(spark: SparkSession, base: str, min_mean_use: float = 0.4,
                      stop_apps: tuple[str, ...] = ("Josha 0", "Rilo 1", "Zenwen 2"), min_apps: int = 3,
                      max_apps: int = 80, out_dir: str | None = None) -> DataFrame:
    """Attribute documents without apps that everybody has and without devices that hardly use theirs.

    An app's use is the share of collected days with activity in its latest window, and a device's
    mean use is taken over all its apps before the stop list applies."""
    u = labelled_usage(spark, base).where(F.col("sex").isin(*LABEL_CODES))
    use = F.coalesce(F.try_divide("use_days", "col_days"), F.lit(0.0))
    apps = u.groupBy("imei", "app_name").agg(F.min("sex").alias("sex"), F.max("sex").alias("other"),
                                             F.max(F.struct("dt", use.alias("use"))).alias("latest"))
    docs = apps.groupBy("imei").agg(
        F.min("sex").alias("sex"), F.max("other").alias("other"), F.avg("latest.use").alias("mean_use"),
        F.array_sort(F.collect_list(F.when(~F.col("app_name").isin(*stop_apps), F.col("app_name"))
                                    if stop_apps else F.col("app_name"))).alias("apps"))
    # a mean that misses the limit by rounding alone reaches it
    kept = docs.where((F.col("sex") == F.col("other")) & (F.col("mean_use") > min_mean_use - 1e-9)
                      & F.size("apps").between(min_apps, max_apps))
    return write_parquet(kept.select("imei", F.when(F.col("sex") == "MALE", 0).otherwise(1).alias("label"),
                                     F.size("apps").alias("n_apps"), "mean_use", "apps"),
                         sub(run_dir(spark, out_dir, "attribute_filters"), "documents"))


ATTRIBUTE_FILTERS_SQL = f"""
with a as (select imei, app_name, min(sex) as lo, max(sex) as hi,
                  max(struct_pack(d := dt, u := case when col_days = 0 then 0 else use_days / col_days end)).u as use
           from ({LABELLED_USAGE_SQL}) where sex in ('MALE', 'FEMALE') group by imei, app_name),
d as (select imei, min(lo) as lo, max(hi) as hi, avg(use) as mean_use,
             list_sort(coalesce(list(app_name) filter (where app_name not in ('Josha 0', 'Rilo 1', 'Zenwen 2')), [])) as apps
      from a group by imei)
select imei, case when lo = 'MALE' then 0 else 1 end as label, cast(len(apps) as int) as n_apps, mean_use, apps
from d where lo = hi and mean_use > 0.4 - 1e-9 and len(apps) between 3 and 80
"""


def term_weighting(n_terms: int) -> Pipeline:
    """Term counts of the app list over all ``n_terms`` apps, then inverse document frequency."""
    return Pipeline(stages=[CountVectorizer(inputCol="apps", outputCol="tf", vocabSize=n_terms),
                            IDF(inputCol="tf", outputCol="features")])


def attribute_train(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Labelled app-list documents with the reproducible split; writes train and test sets,
    the term weighting model fitted on the train set and the term-to-feature dictionary."""
    out = run_dir(spark, out_dir, "attribute_train")
    docs = write_parquet(attribute_documents(spark, base), sub(out, "documents"))
    train = docs.where(F.col("split") == "train")
    n_terms = train.select(F.explode("apps")).distinct().count()
    weighting = term_weighting(max(n_terms, 1)).fit(train)
    weighting.write().overwrite().save(sub(out, "weighting"))
    vocab = weighting.stages[0].vocabulary
    spark.createDataFrame([(t, i) for i, t in enumerate(vocab)], "term string, feature int") \
        .write.mode("overwrite").parquet(sub(out, "dictionary"))
    train.write.mode("overwrite").parquet(sub(out, "train"))
    docs.where(F.col("split") == "test").write.mode("overwrite").parquet(sub(out, "test"))
    return docs


def _train_dir(spark: SparkSession, base: str, train_dir: str | None) -> str:
    if train_dir and path_exists(spark, sub(train_dir, "weighting")):
        return train_dir
    target = run_dir(spark, train_dir, "attribute_train")
    attribute_train(spark, base, target)
    return target


def attribute_model(spark: SparkSession, base: str, out_dir: str | None = None,
                    reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """Linear SVM and logistic regression on TF-IDF app features; test metrics per model.
    Saves both models, the misclassified test rows and the 40 largest positive weights."""
    out = run_dir(spark, out_dir, "attribute_model")
    tdir = _train_dir(spark, base, sub(out, "train"))
    weighting = PipelineModel.load(sub(tdir, "weighting"))
    docs = spark.read.parquet(sub(tdir, "documents"))
    feats = weighting.transform(docs).select("imei", "label", "apps", "split", "features").cache()
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test")
    models = {"svm": LinearSVC(labelCol="label", regParam=reg, maxIter=max_iter),
              "logistic": LogisticRegression(labelCol="label", regParam=reg, maxIter=max_iter)}
    results = []
    for name, est in models.items():
        model = est.fit(train)
        model.write().overwrite().save(sub(out, name))
        scored = model.transform(test).select("imei", F.col("label").alias("y"),
                                              margin().alias("score"))
        metrics = binary_metrics(scored, "score", "y")
        results.append(metrics.select(F.lit(name).alias("model"), "auc", "accuracy", "precision",
                                      "recall", F.col("n").alias("n_test")))
        bad_cases(scored, "imei").write.mode("overwrite").parquet(sub(out, name + "_bad_cases"))
        if name == "svm":
            top_weights(spark, model, weighting).write.mode("overwrite").parquet(
                sub(out, "svm_top_weights"))
    table = write_parquet(results[0].unionByName(results[1]), sub(out, "metrics"))
    feats.unpersist()
    return table


def weight_table(spark: SparkSession, model, weighting: PipelineModel) -> DataFrame:
    """(app, weight) of every vocabulary term; bounded by the vocabulary size."""
    vocab = weighting.stages[0].vocabulary
    coef = model.coefficients.toArray().tolist()
    return spark.createDataFrame(list(zip(vocab, [float(c) for c in coef])), "app string, weight double")


def top_weights(spark: SparkSession, model, weighting: PipelineModel, k: int = 40) -> DataFrame:
    """The ``k`` largest positive weights with their app names."""
    return (weight_table(spark, model, weighting).where(F.col("weight") > 0)
            .orderBy(F.desc("weight"), "app").limit(k))


def _model_dir(spark: SparkSession, base: str, model_dir: str | None) -> str:
    if model_dir and path_exists(spark, sub(model_dir, "svm")):
        return model_dir
    target = run_dir(spark, model_dir, "attribute_model")
    attribute_model(spark, base, target)
    return target


def attribute_predict(spark: SparkSession, base: str, d: float = 1.0,
                      model_dir: str | None = None) -> DataFrame:
    """Score every labelled device with the saved SVM; keep confident predictions that agree
    with the known label (abs(score) >= d and (2 label - 1) score >= 0)."""
    mdir = _model_dir(spark, base, model_dir)
    weighting = PipelineModel.load(sub(mdir, "train", "weighting"))
    svm = LinearSVCModel.load(sub(mdir, "svm"))
    docs = attribute_documents(spark, base)
    scored = svm.transform(weighting.transform(docs)).select("imei", "label", margin().alias("score"))
    signed = (F.lit(2) * F.col("label") - 1) * F.col("score")
    return scored.where((F.abs("score") >= d) & (signed >= 0))


def explain_weights(spark: SparkSession, base: str, model_dir: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Each document's apps with the SVM weight of their feature (0 for apps outside the
    training vocabulary), ranked by absolute weight; also writes the top positive weights."""
    out = run_dir(spark, out_dir, "explain_weights")
    mdir = _model_dir(spark, base, model_dir)
    weighting = PipelineModel.load(sub(mdir, "train", "weighting"))
    svm = LinearSVCModel.load(sub(mdir, "svm"))
    weights = weight_table(spark, svm, weighting)
    top_weights(spark, svm, weighting).write.mode("overwrite").parquet(sub(out, "top_weights"))
    docs = attribute_documents(spark, base).select("imei", F.explode("apps").alias("app"))
    rows = docs.join(weights, "app", "left").select(
        "imei", "app", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    from pyspark.sql.window import Window
    w = Window.partitionBy("imei").orderBy(F.desc(F.abs("weight")), "app")
    return rows.withColumn("rank", F.row_number().over(w))


def feature_fill(spark: SparkSession, base: str, min_apps: int = 5,
                 min_share: float = 0.01) -> DataFrame:
    """Pad documents with fewer than ``min_apps`` apps with the label's typical apps (used
    by at least ``min_share`` of the label's documents), most common first, until full."""
    docs = write_parquet(attribute_documents(spark, base, min_apps=None),
                         run_dir(spark, None, "feature_fill"))
    n_docs = docs.groupBy("label").agg(F.count("*").alias("n_docs"))
    usage = (docs.select("label", F.explode("apps").alias("app")).groupBy("label", "app")
             .agg(F.count("*").alias("k")))
    # two labels of at most max_apps / min_share apps each: small enough to send everywhere
    fillers = (usage.join(F.broadcast(n_docs), "label").where(F.col("k") >= F.col("n_docs") * min_share)
               .groupBy("label")
               .agg(F.array_sort(F.collect_list(F.struct((-F.col("k")).alias("neg"), "app")))
                    .alias("f"))
               .select("label", F.transform("f", lambda s: s["app"]).alias("fillers")))
    short = F.size("apps") < min_apps
    joined = docs.join(F.broadcast(fillers), "label", "left")
    extra = F.slice(F.array_except(F.coalesce("fillers", F.array().cast("array<string>")), "apps"),
                    1, F.greatest(F.lit(min_apps) - F.size("apps"), F.lit(1)))
    apps = F.when(short, F.array_sort(F.array_union("apps", extra))).otherwise(F.col("apps"))
    return joined.select("imei", "label", F.size(apps).alias("n_apps"), apps.alias("apps"))


def app_sex_scores(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per app and sex: the mean share of days on which labelled users use the app, and the
    share of users who have it at all; one list per sex is written, highest score first."""
    out = run_dir(spark, out_dir, "app_sex_scores")
    usage = write_parquet(labelled_usage(spark, base), sub(out, "usage"))
    ratio = F.coalesce(F.try_divide("use_days", "col_days"), F.lit(0.0))
    # distinct users first, so that a popular app is counted in pieces
    per_app = usage.groupBy("app_name", "sex", "uid").agg(F.sum(ratio).alias("s"), F.count("*").alias("k"))
    scores = per_app.groupBy("app_name", "sex").agg((F.sum("s") / F.sum("k")).alias("score"),
                                                    F.count("*").alias("n_users"))
    users = usage.select("sex", "uid").distinct().groupBy("sex").agg(F.count("*").alias("sex_users"))
    saved = write_parquet(scores.join(users, "sex").select(
        "app_name", "sex", "score", "n_users", "sex_users",
        (F.col("n_users") / F.col("sex_users")).alias("reach")), sub(out, "scores"))
    (saved.repartitionByRange("sex", F.desc("score"), "app_name")
     .sortWithinPartitions("sex", F.desc("score"), "app_name")
     .select("sex", F.concat_ws("~", "app_name", "score", "reach").alias("value"))
     .write.mode("overwrite").partitionBy("sex").text(sub(out, "lists")))
    return saved


APP_SEX_SCORES_SQL = f"""
with u as ({LABELLED_USAGE_SQL}),
n as (select sex, count(distinct uid) as sex_users from u group by sex)
select app_name, u.sex, avg(case when col_days = 0 then 0.0 else use_days / col_days end) as score,
       count(distinct uid) as n_users, sex_users, count(distinct uid) / sex_users as reach
from u join n on u.sex = n.sex group by app_name, u.sex, sex_users
"""


def md5_codes(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogue package: MD5 hex, the 31-bit md5_int code used for set fingerprints and
    splits, and the upper-case hex of the app name (which decodes back to the name)."""
    from shoplens.functions import hex_encode, md5_hex, md5_int
    cat = read_table(spark, base, "app_catalog")
    return cat.select("pkg", md5_hex(F.col("pkg")).alias("md5"), md5_int(F.col("pkg")).alias("md5_int"),
                      hex_encode(F.col("app_name")).alias("hex"))


MD5_CODES_SQL = """
select pkg, md5(pkg) as md5, ('0x' || substr(md5(pkg), 1, 10))::bigint % 2147483647 as md5_int,
       upper(hex(app_name)) as hex
from app_catalog
"""
