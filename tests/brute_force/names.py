"""Price file column names and null markers, defined independently of the library's constants."""

NULL_MARKERS = {
    "#N/A N/A",
    *"#N/A #NA -1.#IND -1.#QNAN -NaN -nan 1.#IND 1.#QNAN <NA>".split(),
    *"N/A NA NULL NaN None n/a nan null".split(),
}

METADATA_FIELDS = (
    "hospital_name last_updated_on version hospital_location hospital_address license_number"
).split()
METADATA_KEYS = {*METADATA_FIELDS, "license_number|fl"}
TABULAR_HINTS = (
    "description code code|1 standard_charge|gross payer_name plan_name setting".split()
)

RATE_FIELDS = (
    "negotiated_dollar negotiated_percentage negotiated_algorithm methodology".split()
)
DOLLAR, PERCENTAGE, ALGORITHM, METHODOLOGY, GROSS, CASH, LEAST, MOST = (
    f"standard_charge_{kind}"
    for kind in (*RATE_FIELDS, "gross", "discounted_cash", "min", "max")
)
DRUG_COLUMNS = ("drug_unit_of_measurement", "drug_type_of_measurement")
PAYER_MEASURES = (DOLLAR, PERCENTAGE, ALGORITHM, "estimated_amount", METHODOLOGY)
AMOUNT_COLUMNS = (GROSS, CASH, DOLLAR, PERCENTAGE, "estimated_amount", LEAST, MOST)
RATE_COLUMNS = ("payer_name", "plan_name", *PAYER_MEASURES, LEAST, MOST)
SERVICE_COLUMNS = ("setting", *DRUG_COLUMNS, GROSS, CASH)

CHARGE_COLUMNS = (
    "description",
    "code",
    "code_type",
    "modifiers",
    *SERVICE_COLUMNS,
    *RATE_COLUMNS,
)
LONG_COLUMNS = ("description", "code_1", "code_1_type", "modifiers", *RATE_COLUMNS)
SINGLE_PAYER_COLUMNS = (*LONG_COLUMNS, *SERVICE_COLUMNS, "additional_generic_notes")
STANDARD_NAMES = (*SINGLE_PAYER_COLUMNS, "billing_class", "code_2", "code_2_type")
