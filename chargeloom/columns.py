"""Column names of the charges and metadata tables."""

from collections.abc import Iterable

CHARGE_COLUMNS = (
    "description",
    "code",
    "code_type",
    "modifiers",
    "setting",
    "drug_unit_of_measurement",
    "drug_type_of_measurement",
    "standard_charge_gross",
    "standard_charge_discounted_cash",
    "payer_name",
    "plan_name",
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm",
    "estimated_amount",
    "standard_charge_methodology",
    "standard_charge_min",
    "standard_charge_max",
)

CHARGE_TABLE_COLUMNS = (*CHARGE_COLUMNS, "source_file")

# The columns that a file repeats for every code family.
CODE_FIELDS = ("code", "code_type")

# The columns that a wide-format file repeats for every payer and plan.
PAYER_MEASURES = (
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm",
    "estimated_amount",
    "standard_charge_methodology",
)

# Maps each amount's short name to its source string column.
AMOUNT_COLUMNS = {
    "gross": "standard_charge_gross",
    "cash": "standard_charge_discounted_cash",
    "dollar": "standard_charge_negotiated_dollar",
    "percentage": "standard_charge_negotiated_percentage",
    "estimate": "estimated_amount",
    "stated_min": "standard_charge_min",
    "stated_max": "standard_charge_max",
}

METADATA_FIELDS = (
    "hospital_name",
    "last_updated_on",
    "version",
    "hospital_location",
    "hospital_address",
    "license_number",
)


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema with a string column for each name."""
    return ", ".join(f"{name} STRING" for name in names)
