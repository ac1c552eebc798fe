"""Jobs over the nested register export, its code lists and permission holders."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, WS_SQL, join_distinct, mint_iri, strip_text
from ..operators import register as R
from ..operators.closure import transitive_closure
from ..operators.sizing import broadcast_if_small, join_spread
from ..operators.mapping import blank_node, decimal_literal, emit, iso_date, lang_triple, link_triple, triple, typed_triple
from ..session import cut_lineage
from ..sources.tables import read_table, stored_copy


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "register_records")


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_codes(read_table(spark, data_dir, "code_lists"))


def iri_mint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product IRI per distinct register id: namespace plus the stripped key."""
    ids = _records(spark, data_dir).select("id").distinct()
    return ids.select("id", mint_iri(V.PRODUCT, "id").alias("iri"))


_SQL_WS = WS_SQL

IRI_MINT_SQL = f"""
SELECT DISTINCT id,
       'https://ppp.example.org/product/' || regexp_replace(id, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS iri
FROM register_records
"""


def case_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct ids that differ only in ASCII letter case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ids = _records(spark, data_dir).select("id").distinct()
    folded = ids.select(F.translate("id", upper, upper.lower()).alias("id_folded"), "id")
    return (
        folded.groupBy("id_folded")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


CASE_VARIANT_IDS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM register_records)
SELECT translate(id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id_folded,
       count(*) AS n_ids, list_sort(list(id)) AS ids
FROM ids GROUP BY 1 HAVING count(*) >= 2
"""


def delivery_upsert(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Current-state product table: exports merged in export order into a stored state.

    The merge is incremental and resumable (see
    `streaming.upsert.upsert_exports`); without `state_path` a new folder
    below the checkpoint folder holds the state. `operators.register.current_state`
    computes the same table in one pass.
    """
    from ..session import scratch_path
    from ..streaming.upsert import upsert_exports
    return upsert_exports(_records(spark, data_dir), state_path or scratch_path(spark, "register-upsert"))


DELIVERY_UPSERT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY changed_at DESC, export_ts DESC, name DESC NULLS LAST, w_nbr DESC NULLS LAST, record_kind DESC NULLS LAST
  ) AS rn
  FROM register_records
), v AS (
  SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, changed_at, export_ts FROM register_records) GROUP BY id
)
SELECT r.id, record_kind, w_nbr, name, changed_at, export_ts, v.versions
FROM r JOIN v ON r.id = v.id WHERE rn = 1
"""


def delivery_stream_upsert(spark: SparkSession, data_dir: str, state_path: str | None = None,
                           checkpoint_path: str | None = None) -> DataFrame:
    """Current-state product table kept up to date from a stream of register files.

    Without paths, new folders below the checkpoint folder hold the state and
    the stream checkpoint.
    """
    from ..session import scratch_path
    from ..sources.tables import table_path
    from ..streaming.upsert import stream_upsert
    table = table_path(data_dir, "register_records")
    files = spark.read.parquet(table)
    # A table is a single file or, as Spark writes it, a folder of part files.
    single = all(f.rstrip("/").endswith("register_records.parquet") for f in files.inputFiles())
    source, names = (data_dir, "register_records.parquet") if single else (table, "*.parquet")
    return stream_upsert(
        spark, source, names, files.schema,
        state_path or scratch_path(spark, "register-state"),
        checkpoint_path or scratch_path(spark, "register-stream"),
    )


def holder_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per permission holder key, with the holder's stripped name."""
    cur = R.current_records(_records(spark, data_dir), columns=["permission_holder_keys"])
    keys = cur.select("id", F.explode("permission_holder_keys").alias("holder_key")).where(
        F.col("holder_key").isNotNull()
    ).distinct()
    counts = keys.groupBy("holder_key").agg(F.count(F.lit(1)).alias("n_products"))
    holders = read_table(spark, data_dir, "permission_holders").select(
        F.col("primary_key").alias("holder_key"), strip_text("name").alias("name")
    )
    return counts.join(holders, "holder_key", "left").select("holder_key", "name", "n_products")


def typed_literal_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed literals and holder links of every register row."""
    r = _records(spark, data_dir)
    s = mint_iri(V.PRODUCT, "id")
    w = strip_text("w_nbr")
    base = emit(r, [
        typed_triple(s, V.PPP + "federalAdmissionNumber", F.when(w != "", w), V.XSD_STRING),
        typed_triple(s, V.PPP + "exhaustionDeadline", iso_date("exhaustion_deadline"), V.XSD_DATE),
        typed_triple(s, V.PPP + "soldOutDeadline", iso_date("soldout_deadline"), V.XSD_DATE),
        typed_triple(s, V.PPP + "isSalePermission", F.col("is_sale_permission").cast("string"), V.XSD_BOOLEAN),
    ])
    holders = r.select(s.alias("s"), F.explode("permission_holder_keys").alias("k")).where(F.col("k").isNotNull())
    links = emit(holders, [link_triple(F.col("s"), V.PPP + "permissionHolder", F.concat(F.lit(V.COMPANY), F.col("k")))])
    return base.unionByName(links).distinct()


def _ingredient_tree(cur: DataFrame) -> DataFrame:
    """Triples of all ingredients and their quantities, after the record's id; not yet distinct."""
    ing = R.ingredients(cur).select(
        "id", "ingredient_pos", "ing", mint_iri(V.PRODUCT, "id").alias("P")
    ).withColumn("I", blank_node(F.col("P"), F.lit("ingredient"), F.col("ingredient_pos").cast("string")))
    links = emit(ing, [triple(F.col("P"), V.PPP + "ingredient", F.col("I"), "bnode")], ["id"])
    subs = ing.select("id", "I", F.explode("ing.substance_keys").alias("k")).where(F.col("k").isNotNull())
    sub_t = emit(subs, [triple(F.col("I"), V.PPP + "substance", F.concat(F.lit(V.SUBSTANCE), F.col("k")))], ["id"])
    parts = [links, sub_t]
    for field, _, unit in R.UNITS:
        text, dt = decimal_literal(F.col("ing")[field])
        q = ing.select("id", "I", text.alias("v"), dt.alias("dt")).where(F.col("v").isNotNull()) \
            .withColumn("Q", blank_node(F.col("I"), F.lit(field)))
        parts.append(emit(q, [
            triple(F.col("I"), V.PPP + "share", F.col("Q"), "bnode"),
            triple(F.col("Q"), V.RDF_TYPE, F.lit(V.SCHEMA_QUANTITATIVEVALUE)),
            triple(F.col("Q"), V.SCHEMA_VALUE, F.col("v"), "literal", F.col("dt"), ""),
            triple(F.col("Q"), V.SCHEMA_UNITCODE, F.lit(unit)),
        ], ["id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingredient_tree_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank-node trees of ingredients and quantities for the latest version of each id."""
    return _ingredient_tree(R.current_records(_records(spark, data_dir), R.CHANGE_KEYS, ["ingredients"])).drop("id").distinct()


def register_xml_flatten(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flatten the nested register into per-class tables; returns the ingredient table.

    With `output_dir`, product, ingredient, indication, culture, pest and
    obligation tables are written there, each child keeping its parent keys
    and positions.
    """
    r = _records(spark, data_dir)
    ingredient = R.ingredient_substances(r)
    if output_dir:
        scalar = [c for c, t in r.dtypes if not t.startswith(("array", "struct"))]
        r.select(*scalar).write.mode("errorifexists").parquet(os.path.join(output_dir, "product"))
        ingredient.write.mode("errorifexists").parquet(os.path.join(output_dir, "ingredient"))
        ind = R.indications(r)
        ind.select("id", "export_ts", "changed_at", "indication_pos", "ind.dosage_from", "ind.dosage_to",
                   "ind.waiting_period", "ind.expenditure_form", "ind.expenditure_to", "ind.measure_key",
                   "ind.time_measure_key", "ind.application_area_keys") \
            .write.mode("errorifexists").parquet(os.path.join(output_dir, "indication"))
        for child in ("culture", "pest"):
            ind.select("id", "export_ts", "changed_at", "indication_pos",
                       F.posexplode(f"ind.{child}").alias(f"{child}_pos", "c")) \
                .select("id", "export_ts", "changed_at", "indication_pos", f"{child}_pos", "c.*") \
                .write.mode("errorifexists").parquet(os.path.join(output_dir, child))
        ind.select("id", "export_ts", "changed_at", "indication_pos",
                   F.posexplode("ind.obligation_keys").alias("obligation_pos", "obligation_key")) \
            .write.mode("errorifexists").parquet(os.path.join(output_dir, "obligation"))
    return ingredient


def ingredient_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ingredient shares of current records that are not numbers above zero."""
    cur = R.current_records(_records(spark, data_dir), R.CHANGE_KEYS, ["ingredients"])
    ing = R.ingredients(cur)
    rows = None
    for field, unit, _ in R.UNITS:
        part = ing.select("id", "ingredient_pos", F.lit(unit).alias("unit"), F.col("ing")[field].alias("raw"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(F.col("raw").isNotNull())
    t = strip_text("raw")
    # A well-formed number is at most zero when it has a sign or only zero digits.
    not_positive = t.startswith("-") | t.rlike(r"^0+(\.0+)?\z")
    reason = F.when(~R.decimal_text("raw"), F.lit("not_a_number")).when(not_positive, F.lit("not_positive"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).distinct()


def _codes_above(codes: DataFrame, with_depth: bool = False) -> DataFrame:
    """Every ancestor of each code through its parent keys, if wanted with the fewest edges."""
    sep = "\u0001"
    edges = codes.select("meta_name", "primary_key", F.explode("parent_keys").alias("parent")).where(
        F.col("parent").isNotNull()
    ).select(
        F.concat_ws(sep, "meta_name", "primary_key").alias("start"),
        F.concat_ws(sep, "meta_name", "parent").alias("end"),
    )
    clo = transitive_closure(edges, with_depth=with_depth)
    return clo.select(
        F.split_part("start", F.lit(sep), F.lit(1)).alias("meta_name"),
        F.split_part("start", F.lit(sep), F.lit(2)).alias("primary_key"),
        F.split_part("end", F.lit(sep), F.lit(2)).alias("ancestor_key"),
        *([F.col("depth").cast("int")] if with_depth else []),
    )


def code_hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of each code through its parent keys, with the fewest edges."""
    return _codes_above(_codes(spark, data_dir), with_depth=True)


def code_label_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per code with its descriptions per language, code and parent count."""
    codes = _codes(spark, data_dir)
    d = R.code_descriptions(codes)
    langs = ["de", "fr", "it", "en"]
    labels = d.where(F.col("lang").isin(langs) & (F.col("value") != "")).groupBy("meta_name", "primary_key") \
        .pivot("lang", langs).agg(join_distinct(F.col("value")))
    code = d.where(F.col("code").isNotNull()).groupBy("meta_name", "primary_key").agg(F.min("code").alias("code"))
    base = codes.select(
        "meta_name", "primary_key",
        F.size(F.array_distinct(F.filter("parent_keys", lambda x: x.isNotNull()))).cast("int").alias("n_parents"),
    )
    out = base.join(labels, ["meta_name", "primary_key"], "left").join(code, ["meta_name", "primary_key"], "left")
    return out.select(
        "meta_name", "primary_key", "code",
        *[F.coalesce(F.col(lg), F.lit("")).alias(f"label_{lg}") for lg in langs],
        "n_parents",
    )


def indication_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Culture and pest pairs per indication of current products, with German names."""
    cur = R.current_records(_records(spark, data_dir), columns=["indications"])
    ind = R.indications(cur)
    cult = ind.select(
        "id", "indication_pos",
        F.col("ind.dosage_from").alias("dosage_from"), F.col("ind.dosage_to").alias("dosage_to"),
        F.col("ind.waiting_period").alias("waiting_period"),
        F.explode("ind.culture.primary_key").alias("culture_key"),
        F.col("ind.pest.primary_key").alias("pests"),
    )
    pairs = cult.select("*", F.explode_outer("pests").alias("pest_key")).drop("pests")
    codes = _codes(spark, data_dir)
    cn = R.german_names(codes, "Culture").withColumnRenamed("primary_key", "culture_key").withColumnRenamed("name_de", "culture_de")
    pn = R.german_names(codes, "Pest").withColumnRenamed("primary_key", "pest_key").withColumnRenamed("name_de", "pest_de")
    out = pairs.join(cn, "culture_key", "left").join(pn, "pest_key", "left")
    return out.select(
        "id", "indication_pos", "culture_key", "pest_key", "culture_de", "pest_de",
        "dosage_from", "dosage_to", "waiting_period",
    ).dropDuplicates(["id", "indication_pos", "culture_key", "pest_key"])


def crop_pest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current products are authorised for each crop and pest, and for the groups above them.

    An indication pairs its crops with its pests, and each counts for all groups
    above it. A product counts once per pair. Indications are dealt by product
    before their pairs are formed, so rows are made distinct within a task after
    each hierarchy, and only counts of pairs are shuffled. Neither a pair that
    many products share nor the topmost groups gather in one task.
    """
    ind = R.indications(R.current_records(_records(spark, data_dir), columns=["indications"])).select("id", "ind.culture", "ind.pest").repartition("id")
    pairs = (
        ind.select("id", F.explode("culture.primary_key").alias("culture_key"), F.col("pest.primary_key").alias("pests"))
        .select("id", "culture_key", F.explode("pests").alias("pest_key")).dropna().distinct()
    )
    above = cut_lineage(_codes_above(_codes(spark, data_dir).where(F.col("meta_name").isin("Culture", "Pest"))))
    for key, meta in (("culture_key", "Culture"), ("pest_key", "Pest")):
        groups = broadcast_if_small(above.where(F.col("meta_name") == meta).groupBy(F.col("primary_key").alias(key)).agg(F.collect_set("ancestor_key").alias("above")))
        own = F.array(F.col(key))
        counted = F.array_union(own, F.coalesce("above", own))
        others = [c for c in pairs.columns if c != key]
        pairs = pairs.join(groups, key, "left").select(*others, F.explode(counted).alias(key)).distinct()
    counts = pairs.groupBy("culture_key", "pest_key").agg(F.count(F.lit(1)).alias("n_products"))
    labels = cut_lineage(code_label_pivot(spark, data_dir).where(F.col("meta_name").isin("Culture", "Pest")).select("meta_name", "primary_key", "label_de"))
    for key, meta, name in (("culture_key", "Culture", "culture_de"), ("pest_key", "Pest", "pest_de")):
        named = labels.where(F.col("meta_name") == meta).select(F.col("primary_key").alias(key), F.col("label_de").alias(name))
        counts = counts.join(broadcast_if_small(named), key, "left").fillna("", [name])
    return counts.select("culture_key", "pest_key", "culture_de", "pest_de", "n_products")


def same_product_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current products share each product's admission number base, its composition, or both.

    Numbers such as W-6761 and W-6761-1 have the same base and should be the
    same product, so fewer products of the same composition than of the same
    base are a contradiction. A composition is the set of distinct substances.
    """
    cur = R.current_records(_records(spark, data_dir), columns=["w_nbr", "ingredients"])
    base = F.regexp_extract(strip_text("w_nbr"), r"^([A-Z]-[0-9]+)(-[0-9]+)?\z", 1)
    substances = F.flatten(F.transform("ingredients", lambda i: F.coalesce(i["substance_keys"], F.array().cast("array<string>"))))
    products = cut_lineage(
        cur.groupBy("id").agg(
            F.max(F.when(base != "", base)).alias("base"),
            F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_set(substances))))).alias("composition"))
        .withColumn("both", F.struct("base", "composition"))
    )
    n = products.count()
    for key, name in (("base", "n_base"), ("both", "n_same"), ("composition", "n_composition")):
        sizes = products.where("base IS NOT NULL" if key != "composition" else "true").groupBy(key).agg(F.count(F.lit(1)).alias(name))
        products = join_spread(products, sizes, key, n)
    return products.select("id", "base", "n_base", "n_same", "n_composition")


def substance_product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per substance key, and how many hold it as an active ingredient."""
    cur = R.current_records(_records(spark, data_dir), columns=["ingredients"])
    subs = R.ingredient_substances(cur).where(F.col("substance_key").isNotNull()).select(
        "id", "substance_key", (F.col("substance_type") == "ACTIVE_INGREDIENT").alias("active")
    )
    per = subs.groupBy("substance_key", "id").agg(F.max(F.col("active").cast("int")).alias("active"))
    counts = per.groupBy("substance_key").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum(F.coalesce(F.col("active"), F.lit(0))).cast("long").alias("n_active"),
    )
    codes = _codes(spark, data_dir)
    names = R.german_names(codes, "Substance").withColumnRenamed("primary_key", "substance_key")
    iupac = codes.where(F.col("meta_name") == "Substance").select(
        F.col("primary_key").alias("substance_key"), "iupac_name"
    ).dropDuplicates(["substance_key"])
    return counts.join(names, "substance_key", "left").join(iupac, "substance_key", "left").select(
        "substance_key", "n_products", "n_active", "name_de", "iupac_name"
    )


#: Lists of code keys of a record: field, code list and property.
PRODUCT_CODES = [
    ("product_categories", "ProductCategory", "productCategory"),
    ("formulation_codes", "FormulationCode", "formulationCode"),
    ("danger_symbols", "DangerSymbol", "dangerSymbol"),
    ("signal_words", "SignalWords", "signalWord"),
    ("code_r", "CodeR", "codeR"),
    ("code_s", "CodeS", "codeS"),
]
#: The same for indications.
INDICATION_CODES = [
    ("application_area_keys", "ApplicationArea", "applicationArea"),
    ("obligation_keys", "Obligation", "obligation"),
    ("culture.primary_key", "Culture", "cultivation"),
    ("pest.primary_key", "Pest", "pest"),
    ("culture.additional_text_key", "AdditionalText", "cultivationComment"),
    ("pest.additional_text_key", "AdditionalText", "pestComment"),
]
INDICATION_NUMBERS = {
    "dosage_from": "dosageFrom", "dosage_to": "dosageTo", "waiting_period": "waitingPeriod",
    "expenditure_form": "expenditureFrom", "expenditure_to": "expenditureTo",
}


def code_iri(meta_name: Column, key: Column) -> Column:
    """The IRI of a code-list entry; substances have a namespace of their own."""
    return F.when(meta_name == "Substance", F.concat(F.lit(V.SUBSTANCE), key)).otherwise(
        F.concat(F.lit(V.PPP + "code/"), meta_name, F.lit("/"), key))


def _code_links(rows: DataFrame, subject: str, prefix: str, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Links from a subject to every code key in its lists, all lists in one pass, after the record's id."""
    keys = F.array(*[
        F.struct(F.lit(V.PPP + p).alias("property"), F.lit(meta).alias("meta"), F.col(prefix + field).alias("keys"))
        for field, meta, p in fields
    ])
    links = rows.select("id", subject, F.explode(keys).alias("f")).select("id", subject, "f.property", "f.meta", F.explode("f.keys").alias("k"))
    return emit(links, [F.when(F.col("k").isNotNull(), triple(F.col(subject), F.col("property"), code_iri(F.col("meta"), F.col("k"))))], ["id"])


def register_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole register as one product graph.

    Current versions give product types (by record kind), names, typed
    literals, links to holders and codes, ingredient trees and indication
    nodes with their amounts, units and codes. Holders and code lists give
    companies, substances and codes with their types and multilingual names.
    """
    records = _records(spark, data_dir)
    # Current versions feed five mappings: select them once.
    cur = R.dealt_by_product(stored_copy(R.current_records(records), "current-records"))
    s = mint_iri(V.PRODUCT, "id")
    w = strip_text("w_nbr")
    name = strip_text("name")
    core = emit(cur, [
        triple(s, V.RDF_TYPE, F.concat(F.lit(V.PPP), F.col("record_kind"))),
        lang_triple(s, V.SCHEMA_NAME, F.when(name != "", name), "de"),
        typed_triple(s, V.PPP + "federalAdmissionNumber", F.when(w != "", w), V.XSD_STRING),
        typed_triple(s, V.PPP + "exhaustionDeadline", iso_date("exhaustion_deadline"), V.XSD_DATE),
        typed_triple(s, V.PPP + "soldOutDeadline", iso_date("soldout_deadline"), V.XSD_DATE),
        typed_triple(s, V.PPP + "isSalePermission", F.col("is_sale_permission").cast("string"), V.XSD_BOOLEAN),
        *[typed_triple(s, V.PPP + p, F.when(strip_text(c) != "", strip_text(c)), V.XSD_STRING)
          for c, p in (("admission_number", "foreignAdmissionNumber"), ("package_insert", "packageInsert"),
                       ("termination_reason", "terminationReason"))],
        link_triple(s, V.PPP + "producingCountry", code_iri(F.lit("Country"), F.col("producing_country_key"))),
    ], ["id"])
    product_codes = _code_links(cur.withColumn("P", s), "P", "", PRODUCT_CODES)
    holders = cur.select("id", s.alias("s"), F.explode("permission_holder_keys").alias("k")).where(F.col("k").isNotNull())
    holder_links = emit(holders, [link_triple(F.col("s"), V.PPP + "permissionHolder", F.concat(F.lit(V.COMPANY), F.col("k")))], ["id"])
    tree = _ingredient_tree(cur)
    ing = R.ingredients(cur).select(
        "id", "ing", blank_node(mint_iri(V.PRODUCT, "id"), F.lit("ingredient"), F.col("ingredient_pos").cast("string")).alias("I"))
    ing_t = emit(ing, [
        typed_triple(F.col("I"), V.PPP + "substanceType", F.col("ing.substance_type"), V.XSD_STRING),
        link_triple(F.col("I"), V.PPP + "ingredientComment", code_iri(F.lit("AdditionalText"), F.col("ing.additional_text_key"))),
    ], ["id"])
    ind = R.indications(cur).select(
        "id", "indication_pos", "ind", mint_iri(V.PRODUCT, "id").alias("P")
    ).withColumn("N", blank_node(F.col("P"), F.lit("indication"), F.col("indication_pos").cast("string")))
    ind_t = emit(ind, [
        triple(F.col("P"), V.PPP + "indication", F.col("N"), "bnode"),
        *[typed_triple(F.col("N"), V.PPP + p, decimal_literal(F.col(f"ind.{c}"))[0], V.XSD_DECIMAL)
          for c, p in INDICATION_NUMBERS.items()],
        link_triple(F.col("N"), V.PPP + "measure", code_iri(F.lit("Measure"), F.col("ind.measure_key"))),
        link_triple(F.col("N"), V.PPP + "timeMeasure", code_iri(F.lit("TimeMeasure"), F.col("ind.time_measure_key"))),
    ], ["id"])
    ind_links = _code_links(ind, "N", "ind.", INDICATION_CODES)
    companies = read_table(spark, data_dir, "permission_holders")
    cs = F.concat(F.lit(V.COMPANY), F.col("primary_key"))
    comp_t = emit(companies, [
        triple(cs, V.RDF_TYPE, F.lit(V.PPP + "Company")),
        lang_triple(cs, V.SCHEMA_NAME, strip_text("name"), ""),
    ]).withColumn("o_dt", F.when(F.col("p") == V.SCHEMA_NAME, F.lit(V.XSD_STRING)).otherwise(F.col("o_dt")))
    codes = _codes(spark, data_dir)
    code = code_iri(F.col("meta_name"), F.col("primary_key"))
    code_types = emit(codes, [triple(code, V.RDF_TYPE, F.concat(F.lit(V.PPP), F.col("meta_name")))])
    d = R.code_descriptions(codes).where((F.col("value") != "") & F.col("lang").isNotNull())
    code_t = emit(d, [lang_triple(code, V.SCHEMA_NAME, F.col("value"), "x").withField("o_lang", F.col("lang"))])
    products = core
    for part in (product_codes, holder_links, tree, ing_t, ind_t, ind_links):
        products = products.unionByName(part)
    # Subjects of holders and codes have namespaces of their own, so no product triple is among theirs.
    lists = comp_t.unionByName(code_types).unionByName(code_t).select(*TRIPLE_COLUMNS).distinct()
    return products.distinct().select(*TRIPLE_COLUMNS).unionByName(lists)


# Reference SQL (DuckDB): current records keep every row tied on the winning version.
_CURRENT_SQL = """
cur AS (
  SELECT * FROM register_records
  QUALIFY rank() OVER (PARTITION BY id ORDER BY changed_at DESC, export_ts DESC,
                       name DESC NULLS LAST, w_nbr DESC NULLS LAST) = 1
)"""

_LATEST_CODES_SQL = """
codes AS (
  SELECT * FROM code_lists
  QUALIFY row_number() OVER (PARTITION BY meta_name, primary_key ORDER BY changed_at DESC) = 1
)"""

_STRIP = f"'^{_SQL_WS}+|{_SQL_WS}+$'"

HOLDER_PRODUCT_COUNTS_SQL = f"""
WITH {_CURRENT_SQL},
k AS (SELECT DISTINCT id, holder_key FROM (SELECT id, unnest(permission_holder_keys) AS holder_key FROM cur)
      WHERE holder_key IS NOT NULL)
SELECT k.holder_key, regexp_replace(h.name, {_STRIP}, '', 'g') AS name, count(*) AS n_products
FROM k LEFT JOIN permission_holders h ON h.primary_key = k.holder_key
GROUP BY k.holder_key, h.name
"""

SUBSTANCE_PRODUCT_INDEX_SQL = f"""
WITH {_CURRENT_SQL}, {_LATEST_CODES_SQL},
ing AS (SELECT id, unnest(ingredients) AS ing FROM cur),
sk AS (SELECT id, ing.substance_type AS st, unnest(ing.substance_keys) AS k FROM ing),
d AS (SELECT primary_key, lower(x.language) AS lg, regexp_replace(x.value, {_STRIP}, '', 'g') AS v
      FROM (SELECT primary_key, unnest(descriptions) AS x FROM codes WHERE meta_name = 'Substance')),
names AS (SELECT primary_key, min(v) AS name_de FROM d WHERE lg = 'de' AND v <> '' GROUP BY primary_key),
iupac AS (SELECT primary_key, max(iupac_name) AS iupac_name FROM codes WHERE meta_name = 'Substance' GROUP BY primary_key)
SELECT sk.k AS substance_key, count(DISTINCT sk.id) AS n_products,
       count(DISTINCT CASE WHEN sk.st = 'ACTIVE_INGREDIENT' THEN sk.id END) AS n_active,
       names.name_de, iupac.iupac_name
FROM sk LEFT JOIN names ON names.primary_key = sk.k LEFT JOIN iupac ON iupac.primary_key = sk.k
WHERE sk.k IS NOT NULL
GROUP BY sk.k, names.name_de, iupac.iupac_name
"""

CODE_LABEL_PIVOT_SQL = f"""
WITH {_LATEST_CODES_SQL},
d AS (SELECT meta_name, primary_key, lower(x.language) AS lg, regexp_replace(x.value, {_STRIP}, '', 'g') AS v,
             x.code AS code
      FROM (SELECT meta_name, primary_key, unnest(descriptions) AS x FROM codes)),
a AS (
  SELECT meta_name, primary_key, min(code) AS code,
    string_agg(DISTINCT v, chr(10) || '---' || chr(10) ORDER BY v) FILTER (WHERE lg = 'de' AND v <> '') AS de,
    string_agg(DISTINCT v, chr(10) || '---' || chr(10) ORDER BY v) FILTER (WHERE lg = 'fr' AND v <> '') AS fr,
    string_agg(DISTINCT v, chr(10) || '---' || chr(10) ORDER BY v) FILTER (WHERE lg = 'it' AND v <> '') AS it,
    string_agg(DISTINCT v, chr(10) || '---' || chr(10) ORDER BY v) FILTER (WHERE lg = 'en' AND v <> '') AS en
  FROM d GROUP BY meta_name, primary_key
)
SELECT c.meta_name, c.primary_key, a.code, coalesce(a.de, '') AS label_de, coalesce(a.fr, '') AS label_fr,
       coalesce(a.it, '') AS label_it, coalesce(a.en, '') AS label_en,
       CAST(len(list_distinct(c.parent_keys)) AS INTEGER) AS n_parents
FROM codes c LEFT JOIN a ON a.meta_name = c.meta_name AND a.primary_key = c.primary_key
"""

TYPED_LITERAL_TRIPLES_SQL = f"""
WITH r AS (
  SELECT 'https://ppp.example.org/product/' || regexp_replace(id, {_STRIP}, '', 'g') AS s, *,
         regexp_replace(w_nbr, {_STRIP}, '', 'g') AS w
  FROM register_records
), dates AS (
  SELECT s, p, CASE
      WHEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN strftime(try_strptime(t, '%Y-%m-%d'), '%Y-%m-%d')
      WHEN regexp_matches(t, '^[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}$') THEN strftime(try_strptime(t, '%d.%m.%Y'), '%Y-%m-%d')
      WHEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} 00:00:00[.]000$')
        THEN strftime(try_strptime(substr(t, 1, 10), '%Y-%m-%d'), '%Y-%m-%d')
    END AS o
  FROM (SELECT s, 'https://ppp.example.org/exhaustionDeadline' AS p, exhaustion_deadline AS t FROM r
        UNION ALL SELECT s, 'https://ppp.example.org/soldOutDeadline', soldout_deadline FROM r)
)
SELECT s, 'https://ppp.example.org/federalAdmissionNumber' AS p, w AS o, 'literal' AS o_kind,
       'http://www.w3.org/2001/XMLSchema#string' AS o_dt, '' AS o_lang FROM r WHERE w IS NOT NULL AND w <> ''
UNION
SELECT s, p, o, 'literal', 'http://www.w3.org/2001/XMLSchema#date', '' FROM dates WHERE o IS NOT NULL
UNION
SELECT s, 'https://ppp.example.org/isSalePermission', CAST(is_sale_permission AS VARCHAR), 'literal',
       'http://www.w3.org/2001/XMLSchema#boolean', '' FROM r WHERE is_sale_permission IS NOT NULL
UNION
SELECT s, 'https://ppp.example.org/permissionHolder', 'https://ppp.example.org/company/' || k, 'iri', '', ''
FROM (SELECT s, unnest(permission_holder_keys) AS k FROM r) WHERE k IS NOT NULL
"""

INGREDIENT_SHARE_CHECK_SQL = f"""
WITH cur AS (
  SELECT * FROM register_records
  QUALIFY rank() OVER (PARTITION BY id ORDER BY changed_at DESC, export_ts DESC) = 1
), ing AS (
  SELECT id, CAST(generate_subscripts(ingredients, 1) - 1 AS INTEGER) AS ingredient_pos,
         unnest(ingredients) AS ing FROM cur
), q AS (
  SELECT id, ingredient_pos, 'percent' AS unit, ing.in_percent AS raw FROM ing
  UNION ALL SELECT id, ingredient_pos, 'g/l', ing.in_gramm_per_litre FROM ing
), t AS (SELECT *, regexp_replace(raw, {_STRIP}, '', 'g') AS v FROM q WHERE raw IS NOT NULL)
SELECT DISTINCT id, ingredient_pos, unit, raw,
  CASE WHEN NOT regexp_matches(v, '^-?[0-9]+([.][0-9]+)?$') THEN 'not_a_number'
       WHEN TRY_CAST(v AS DOUBLE) <= 0 THEN 'not_positive' END AS reason
FROM t
WHERE NOT regexp_matches(v, '^-?[0-9]+([.][0-9]+)?$') OR TRY_CAST(v AS DOUBLE) <= 0
"""

CODE_HIERARCHY_CLOSURE_SQL = f"""
WITH RECURSIVE {_LATEST_CODES_SQL},
edges AS (
  SELECT DISTINCT meta_name, primary_key AS a, parent AS b
  FROM (SELECT meta_name, primary_key, unnest(parent_keys) AS parent FROM codes) WHERE parent IS NOT NULL
),
bound AS (SELECT count(*) + 1 AS n FROM edges),
walk(meta_name, a, b, depth) AS (
  SELECT meta_name, a, b, 1 FROM edges
  UNION
  SELECT w.meta_name, w.a, e.b, w.depth + 1 FROM walk w JOIN edges e ON e.meta_name = w.meta_name AND e.a = w.b
  WHERE w.depth < (SELECT n FROM bound)
)
SELECT meta_name, a AS primary_key, b AS ancestor_key, CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY meta_name, a, b
"""

REGISTER_INGREDIENT_TABLE_SQL = """
WITH ing AS (
  SELECT id, export_ts, changed_at, CAST(generate_subscripts(ingredients, 1) - 1 AS INTEGER) AS ingredient_pos,
         unnest(ingredients) AS ing
  FROM register_records
), keyed AS (
  SELECT id, export_ts, changed_at, ingredient_pos, ing.substance_type AS substance_type,
         CASE WHEN len(ing.substance_keys) = 0 OR ing.substance_keys IS NULL THEN [NULL] ELSE ing.substance_keys END AS ks,
         CASE WHEN len(ing.substance_keys) = 0 OR ing.substance_keys IS NULL THEN [NULL] ELSE
              range(0, len(ing.substance_keys)) END AS ps,
         ing.in_percent AS in_percent, ing.in_gramm_per_litre AS in_gramm_per_litre
  FROM ing
)
SELECT id, export_ts, changed_at, ingredient_pos, substance_type,
       CAST(unnest(ps) AS INTEGER) AS substance_pos, unnest(ks) AS substance_key, in_percent, in_gramm_per_litre
FROM keyed
"""

INDICATION_CATALOGUE_SQL = f"""
WITH {_CURRENT_SQL}, {_LATEST_CODES_SQL},
ind AS (
  SELECT id, CAST(generate_subscripts(indications, 1) - 1 AS INTEGER) AS indication_pos, unnest(indications) AS ind
  FROM cur
), cul AS (
  SELECT id, indication_pos, ind, unnest(ind.culture).primary_key AS culture_key FROM ind
), pairs AS (
  SELECT id, indication_pos, culture_key, ind.dosage_from AS dosage_from, ind.dosage_to AS dosage_to,
         ind.waiting_period AS waiting_period,
         unnest(CASE WHEN len(ind.pest) = 0 THEN [NULL] ELSE list_transform(ind.pest, lambda x: x.primary_key) END) AS pest_key
  FROM cul
), names AS (
  SELECT meta_name, primary_key, min(v) AS name_de FROM (
    SELECT meta_name, primary_key, lower(x.language) AS lg, regexp_replace(x.value, {_STRIP}, '', 'g') AS v
    FROM (SELECT meta_name, primary_key, unnest(descriptions) AS x FROM codes WHERE meta_name IN ('Culture', 'Pest')))
  WHERE lg = 'de' AND v <> '' GROUP BY meta_name, primary_key
)
SELECT DISTINCT p.id, p.indication_pos, p.culture_key, p.pest_key, c.name_de AS culture_de, q.name_de AS pest_de,
       p.dosage_from, p.dosage_to, p.waiting_period
FROM pairs p
LEFT JOIN names c ON c.meta_name = 'Culture' AND c.primary_key = p.culture_key
LEFT JOIN names q ON q.meta_name = 'Pest' AND q.primary_key = p.pest_key
"""


CROP_PEST_COVERAGE_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT id, culture_key, pest_key FROM ({INDICATION_CATALOGUE_SQL}) WHERE culture_key IS NOT NULL AND pest_key IS NOT NULL
), up AS (
  SELECT meta_name, primary_key, ancestor_key FROM ({CODE_HIERARCHY_CLOSURE_SQL})
), crops AS (
  SELECT id, culture_key, pest_key FROM pairs
  UNION SELECT id, ancestor_key, pest_key FROM pairs JOIN up ON meta_name = 'Culture' AND primary_key = culture_key
), counted AS (
  SELECT id, culture_key, pest_key FROM crops
  UNION SELECT id, culture_key, ancestor_key FROM crops JOIN up ON meta_name = 'Pest' AND primary_key = pest_key
), labels AS (SELECT meta_name, primary_key, label_de FROM ({CODE_LABEL_PIVOT_SQL}))
SELECT culture_key, pest_key, coalesce(any_value(c.label_de), '') AS culture_de, coalesce(any_value(q.label_de), '') AS pest_de,
       count(DISTINCT id) AS n_products
FROM counted
LEFT JOIN labels c ON c.meta_name = 'Culture' AND c.primary_key = culture_key
LEFT JOIN labels q ON q.meta_name = 'Pest' AND q.primary_key = pest_key
GROUP BY culture_key, pest_key
"""
