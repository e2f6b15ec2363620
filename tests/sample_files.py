"""Hand-written price files and their expected charge rows. All names and prices are fictional."""

from chargeloom.columns import CHARGE_TABLE_COLUMNS

PAYER_PREFIXES = ("Harbor Blue", "Acme")

PREAMBLE = (
    "hospital_name,last_updated_on,version,hospital_location,hospital_address,license_number|FL\n"
    'Gen Hospital,2024-07-01,2.0.0,"Tampa, FL",1 Main St,4021\n'
)

WIDE_CSV = PREAMBLE + (
    "description,code|1,code|1|type,code|2,code|2|type,setting,standard_charge|gross,"
    "standard_charge|discounted_cash,standard_charge|Acme|PPO|negotiated_dollar,"
    "standard_charge|Acme|PPO|methodology,estimated_amount|Acme|PPO,"
    "standard_charge|Harbor Blue|HMO|negotiated_percentage,standard_charge|min,"
    "standard_charge|max,additional_generic_notes\n"
    '"Knee ""scope"", left",29881,CPT,0360,RC,outpatient,"12,500.00",N/A,"4,100.50",fee schedule,,'
    "45%,100,900,x\n"
    "Shoulder,29827,CPT,,,inpatient,,,,,77,,,,\n"
    "Aspirin,J1,HCPCS,,,both,5,,,,,,,,\n"
    ",,,,,,,,,,,,,,\n"
)

LONG_CSV = PREAMBLE + (
    "description,code|1,code|1|type,payer_name,plan_name,modifiers,"
    "standard_charge|negotiated_dollar,standard_charge|negotiated_percentage,"
    "standard_charge|negotiated_algorithm,estimated_amount,standard_charge|min,"
    "standard_charge|max,standard_charge|methodology\n"
    "Hip,27130,CPT,Corvin Health Plan,Open,,900,,,,1,2,case rate\n"
    "Inject,20610,CPT,,,,,,,55,,,\n"
    "Hip2,27130,cpt,A,B,,1,,,,,,\n"
)


def make_long_csv(n_charges):
    """Return a long-format CSV string with ``n_charges`` charge rows."""
    lines = LONG_CSV.splitlines(keepends=True)
    return "".join(lines[:3]) + lines[3] * n_charges


def make_charge(**values):
    """Build a charges table row from values keyed by column name, minus any ``standard_charge_`` prefix."""
    return tuple(
        values.get(column.removeprefix("standard_charge_"))
        for column in CHARGE_TABLE_COLUMNS
    )


def wide_charges(source_file):
    common_fields = {
        "description": 'Knee "scope", left',
        "code": "29881",
        "code_type": "CPT",
        "setting": "outpatient",
        "gross": "12500.00",
        "min": "100",
        "max": "900",
        "source_file": source_file,
    }
    acme_rate = {"negotiated_dollar": "4100.50", "methodology": "fee schedule"}
    return [
        make_charge(**common_fields, payer_name="acme", plan_name="ppo", **acme_rate),
        make_charge(
            **common_fields,
            payer_name="harbor blue",
            plan_name="hmo",
            negotiated_percentage="45"
        ),
    ]


def long_charges(source_file, description="Hip", methodology="case rate"):
    return [
        make_charge(
            description=description,
            code="27130",
            code_type="CPT",
            payer_name="Corvin Health Plan",
            plan_name="Open",
            negotiated_dollar="900",
            min="1",
            max="2",
            methodology=methodology,
            source_file=source_file,
        )
    ]
