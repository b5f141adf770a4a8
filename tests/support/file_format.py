"""Price file format constants, defined independently of the library so tests catch a mistake in either copy."""

NULL_PLACEHOLDERS = {"", "n/a", "na", "null", "none", "-"}
BILLABLE_TYPES = ["CPT", "HCPCS", "MS-DRG", "DRG", "APR-DRG"]

# Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
WHITESPACE = "".join(
    chr(codepoint)
    for codepoint in range(0x3001)
    if chr(codepoint).isspace() and not 0x1C <= codepoint <= 0x1F
)

METADATA_LABELS = {
    "hospital_name": "hospital_name",
    "last_updated_on": "last_updated_on",
    "mrf_version": "version",
}
CHARGE_HEADERS = {
    "description": "description",
    "setting": "setting",
    "code_1": "code|1",
    "code_1_type": "code|1|type",
    "code_2": "code|2",
    "code_2_type": "code|2|type",
    "gross_charge": "standard_charge|gross",
    "discounted_cash": "standard_charge|discounted_cash",
    "payer_name": "payer_name",
    "plan_name": "plan_name",
    "negotiated_dollar": "standard_charge|negotiated_dollar",
    "negotiated_percentage": "standard_charge|negotiated_percentage",
    "negotiated_algorithm": "standard_charge|negotiated_algorithm",
    "methodology": "standard_charge|methodology",
    "min_charge": "standard_charge|min",
    "max_charge": "standard_charge|max",
}
PRICE_COLUMNS = [
    "gross_charge",
    "discounted_cash",
    "negotiated_dollar",
    "negotiated_percentage",
    "min_charge",
    "max_charge",
]
TEXT_COLUMNS = [
    name for name in METADATA_LABELS | CHARGE_HEADERS if name not in PRICE_COLUMNS
]
STAGED_COLUMNS = ["hospital_id", *METADATA_LABELS, *CHARGE_HEADERS]
