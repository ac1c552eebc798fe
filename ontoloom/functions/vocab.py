"""Namespaces, vocabulary IRIs and fixed lookup values used across the library."""

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
SH = "http://www.w3.org/ns/shacl#"
SKOS = "http://www.w3.org/2004/02/skos/core#"
SCHEMA = "http://schema.org/"
UNIT = "http://qudt.org/vocab/unit/"

PPP = "https://ppp.example.org/"
PRODUCT = PPP + "product/"
SUBSTANCE = PPP + "substance/"
COMPANY = PPP + "company/"
GHS = PPP + "ghs/"
SHAPES = PPP + "shapes/"

KB = "http://kb.example.org/entity/"
KBT = "http://kb.example.org/prop/direct/"

GRAPH_ONTOLOGY = PPP + "graph/ontology"
GRAPH_WORKSHOP = PPP + "graph/workshop"
GRAPH_GHS = PPP + "graph/ghs"
GRAPH_SHAPES = PPP + "graph/shapes"
GRAPH_PRODUCTS = PPP + "graph/products"

WORKSHOP_DEF = "https://ws-model.example.org/def/"

RDF_TYPE = RDF + "type"
RDF_FIRST = RDF + "first"
RDF_REST = RDF + "rest"
RDF_NIL = RDF + "nil"
RDF_LANGSTRING = RDF + "langString"
RDFS_SUBCLASSOF = RDFS + "subClassOf"
RDFS_SUBPROPERTYOF = RDFS + "subPropertyOf"
RDFS_LABEL = RDFS + "label"
RDFS_COMMENT = RDFS + "comment"
RDFS_SEEALSO = RDFS + "seeAlso"
RDFS_ISDEFINEDBY = RDFS + "isDefinedBy"
OWL_CLASS = OWL + "Class"
OWL_INVERSEOF = OWL + "inverseOf"
OWL_SAMEAS = OWL + "sameAs"
OWL_RESTRICTION = OWL + "Restriction"
OWL_OBJECTPROPERTY = OWL + "ObjectProperty"
OWL_DATATYPEPROPERTY = OWL + "DatatypeProperty"
XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_BOOLEAN = XSD + "boolean"
XSD_DATE = XSD + "date"
SCHEMA_NAME = SCHEMA + "name"
SCHEMA_DESCRIPTION = SCHEMA + "description"
SCHEMA_IDENTIFIER = SCHEMA + "identifier"
SCHEMA_IMAGE = SCHEMA + "image"
SCHEMA_VALUE = SCHEMA + "value"
SCHEMA_UNITCODE = SCHEMA + "unitCode"
SCHEMA_QUANTITATIVEVALUE = SCHEMA + "QuantitativeValue"

# Prefix map for compact names; schema is always bound to http://schema.org/.
PREFIXES = {
    "": PPP,
    "product": PRODUCT,
    "substance": SUBSTANCE,
    "company": COMPANY,
    "ghs": GHS,
    "schema": SCHEMA,
    "unit": UNIT,
    "xsd": XSD,
    "rdf": RDF,
    "rdfs": RDFS,
    "owl": OWL,
}

# Missing-value markers of a raw export: the empty string and the 18 default
# missing-value spellings of common CSV readers, matched exactly.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Raw product export header, in file order.
PRODUCT_EXPORT_COLUMNS = [
    "NK_PRODUCT", "wNbr", "NK_PI_Product", "NK_SP_PRODUCT", "NK_PRODUCT_IND",
    "ID", "CODE", "TYPE", "NAME", "admissionnumber",
    "producingCountryPrimaryKey", "exhaustionDeadline", "soldoutDeadline",
    "isSalePermission", "packageInsert", "terminationReason",
]

# Raw code export header, in file order.
CODE_EXPORT_COLUMNS = [
    "NK_PRODUCT", "wNbr", "CODE_TYPE", "CODE_PK", "CODE", "LANGUAGE", "TEXT",
    "VALID_FROM", "VALID_TO",
]

# Column renames for the product export: raw header name to processed name.
COLUMN_RENAMES = {
    "NK_PRODUCT": "product_id",
    "wNbr": "w_number",
    "NK_PI_Product": "product_internal_id",
    "NK_SP_PRODUCT": "service_provider_product_id",
    "NK_PRODUCT_IND": "product_indicator",
    "ID": "record_id",
    "CODE": "product_code",
    "TYPE": "product_type",
    "NAME": "product_name",
    "admissionnumber": "admission_number",
    "producingCountryPrimaryKey": "producing_country_id",
    "exhaustionDeadline": "exhaustion_deadline",
    "soldoutDeadline": "sold_out_deadline",
    "isSalePermission": "sale_permission",
    "packageInsert": "package_insert_flag",
    "terminationReason": "termination_reason",
}

# Value recodes, keyed by the column name after renaming.
VALUE_RECODES = {
    "product_type": {"A": "audio", "V": "video"},
    "sale_permission": {"Y": "true", "N": "false"},
}

DEFAULT_PRODUCT_CLASS = "PlantProtectionProduct"

# Characters that may not appear in an IRI minted from a code.
IRI_FORBIDDEN_CLASS = r'[\s<>"{}|^`\\]'

# Numeric XSD datatypes that a value comparison accepts.
NUMERIC_DATATYPES = [
    XSD + t for t in (
        "integer", "decimal", "double", "float", "long", "int", "short", "byte",
        "nonNegativeInteger", "nonPositiveInteger", "positiveInteger",
        "negativeInteger", "unsignedLong", "unsignedInt", "unsignedShort",
        "unsignedByte",
    )
]
INTEGER_DATATYPES = [d for d in NUMERIC_DATATYPES if d not in (XSD_DECIMAL, XSD + "double", XSD + "float")]

# Separator of joined multi-valued catalogue cells.
CELL_SEPARATOR = "\n---\n"

CATALOGUE_LANGUAGES = ["de", "en", "fr", "it"]
