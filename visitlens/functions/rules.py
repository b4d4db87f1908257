"""Classification rules, kept as data.

Each rule set is written out in full, in the order the clinic's feature
definitions list them.  Operators turn them into Column expressions.
"""

from __future__ import annotations

# Diagnosis conditions by ICD9 code.  "prefix" entries are LIKE patterns;
# "exact" entries are equality tests (trailing blanks ignored).
CONDITION_ORDER = ("depression", "preg", "anxiety", "tobacco", "stroke", "drug_dep", "pain", "diabetes")
CONDITION_PATTERNS: dict[str, tuple[str, ...]] = {
    "depression": ("296%", "311%"),
    "preg": ("v22%", "650%"),
    "anxiety": ("300%",),
    "tobacco": (),
    "stroke": (),
    "drug_dep": ("304%",),
    "pain": ("308%",),
    "diabetes": ("250%",),
}
CONDITION_EXACT: dict[str, tuple[str, ...]] = {
    "depression": (),
    "preg": (),
    "anxiety": (),
    "tobacco": ("305.1",),
    "stroke": ("434.91",),
    "drug_dep": (),
    "pain": (),
    "diabetes": (),
}
# Procedure codes for deliveries that also mark pregnancy, valid only in the
# CPT code set of the event dictionary.
PREGNANCY_CPT_CODES = ("59400", "59510")
ICD9_CODE_SET = "ICD9"
CPT_CODE_SET = "CPT"

# Conditions carried from coded events into the patient profile; the latest
# pregnancy event is carried as a date instead of a flag.
EVENT_CONDITIONS = ("depression", "anxiety", "stroke", "pain", "diabetes")
MERGED_CONDITIONS = ("depression", "anxiety", "stroke", "pain", "diabetes", "preg")

# Appointment reason classes: LIKE patterns on the comma-free reason text.
# The behavioural-health class is a whole-text rule instead (see BH_REASON_REGEX).
REASON_PATTERNS: dict[str, tuple[str, ...]] = {
    "appt_reason_dental": ("D %", "D-%", "Den%", "%Dental%"),
    "appt_reason_off_visit": ("%Office Visit%", "%Off Visit%", "% OV %"),
    "appt_reason_est_pat": ("%Established Patient%",),
    "appt_reason_new_pat": ("%new patient%",),
    "appt_reason_est_clin": ("%Established Clinic%",),
    "appt_reason_wc": ("%Well Child%", "%WC%"),
    "appt_reason_rout": ("%rout%",),
}
# 'BH-' or 'BH ' as the whole text, tolerating extra trailing blanks.
BH_REASON_REGEX = r"^(?i)bh(- *| +)\z"
REASON_COLUMNS = (
    "appt_reason_dental", "appt_reason_bh", "appt_reason_off_visit", "appt_reason_est_pat",
    "appt_reason_est_clin", "appt_reason_new_pat", "appt_reason_wc", "appt_reason_rout",
)

# Provider specialty classes: LIKE patterns tried on both specialty columns.
# Family practice is an equality on the curated column and a pattern on the
# raw column (see FAMILY_PRACTICE).
SPECIALTY_PATTERNS: dict[str, tuple[str, ...]] = {
    "prov_dent": ("%dent%",),
    "prov_phys_asst": ("%Phys%Assis%",),
    "prov_pcp": ("%PCP%",),
    "prov_mental": ("%mental%",),
    "prov_obgy": ("%Gynecology%", "%OBGYN%"),
    "prov_intrnl_med": ("%Internal Medicine%",),
    "prov_gen_prac": ("%General Practice%",),
}
FAMILY_PRACTICE = "Family Practice"
SPECIALTY_COLUMNS = (
    "prov_fam_prac", "prov_dent", "prov_phys_asst", "prov_pcp", "prov_mental",
    "prov_obgy", "prov_intrnl_med", "prov_gen_prac",
)

# Demographic codes by text equality; anything else (and NULL) takes the
# fallback code.
HISPANIC_ETHNICITY = ("Hispanic or Latino", "Hispanic/Latino")
HISPANIC_RACE = ("Hispanic or Latino",)
RACE_CODES = (
    (1, ("Black or African American", "Black/African American")),
    (2, ("White",)),
    (3, ("Asian",)),
)
RACE_OTHER = 4
LANGUAGE_CODES = (
    (1, ("English",)),
    (2, ("Chinese",)),
    (3, ("Spanish", "Spanish; Castilian")),
)
LANGUAGE_OTHER = 4
MALE = "M"

# Payer types that count as insurance, with their codes.
INSURANCE_TYPES = (("Commercial", 1), ("Medicaid", 2), ("Medicare", 3))

# Own income texts that mean "not reported"; the ZIP's income is used instead.
UNREPORTED_INCOME = ("0", "0.00")
# A plain decimal or exponent number, the only income text that is read.
NUMBER_REGEX = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Great-circle distance radius in miles.
EARTH_RADIUS_MILES = 3958.8

# Time-of-day, season and band edges.
SEASONS = ((1, 3, "Winter"), (4, 6, "Spring"), (7, 9, "Summer"), (10, 12, " fall"))
