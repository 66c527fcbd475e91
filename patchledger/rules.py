"""Rule tables the cleaning and reporting operators apply.

Every table here is a default argument: operators accept their own rules, so
the same code serves other labs and other systems of record. Values that must
match the established lab conventions are written out plainly, in the order
the lab keeps them.
"""

from __future__ import annotations

# Status spellings folded onto the two canonical outcomes (exact match).
STATUS_RECODES = {
    "SUCCESS (high confidence)": "SUCCESS",
    "NO ATTEMPTS": "FAILURE",
    "Failure": "FAILURE",
}

# Reporter (approach.creCell) spellings; None means "recode to null".
REPORTER_RECODES = {
    "Cre+": "Positive",
    "Cre-": "Negative",
    "human": None,
    "None": None,
}

# Post-patch nucleus states (extraction.postPatch).
POST_PATCH_RECODES = {
    "Nucleated": "nucleus_present",
    "Partial-Nucleus": "nucleus_present",
    "entire_cell": "nucleus_present",
    "No-Seal": "nucleus_absent",
}

# Project name (approach.pilotName): these values, and null, become 'None'.
PROJECT_TO_NONE = ("Channel_Recording",)

CHANNEL_RECORDING = "Channel_Recording"

# Tube tokens that mean "no tube was collected".
NO_TUBE_TOKENS = ("NA", "na", "N/A", "n/a")

# Species by slice-name prefix; first matching group wins, else DEFAULT_SPECIES.
SPECIES_PREFIXES = [
    (("H1", "H2"), "Human"),
    (("QM", "Q20.26.007", "Q21.26.003", "Q21.26.017", "Q21.26.019", "Q21.26.023"),
     "NHP-Macaca mulatta"),
    (("QN", "Q19", "Q20.26.001", "Q20.26.009", "Q21.26.005", "Q21.26.006", "Q21.26.008",
      "Q21.26.009", "Q21.26.013", "Q21.26.015", "Q21.26.021"), "NHP-Macaca nemestrina"),
    (("QF",), "NHP-Macaca fascicularis"),
    (("SS", "SC", "SC2", "Q21.26.020"), "NHP-Saimiri sciureus"),
]
DEFAULT_SPECIES = "Mouse"

# Brain-region whole-value aliases, applied after 'layer ' -> 'L' and '/' -> '-'.
ROI_ALIASES = {
    "MH": "EPIMH",
    "LH": "EPILH",
    "HIPCA1": "HIP_CA1",
    "HIPCA2": "HIP_CA2",
    "HIPCA3": "HIP_CA3",
    "HIPCA1slm": "HIP_CA1slm",
    "HIPCA2slm": "HIP_CA2slm",
    "HIPCA3slm": "HIP_CA3slm",
    "HIPCA1so": "HIP_CA1so",
    "HIPCA2so": "HIP_CA2so",
    "HIPCA3so": "HIP_CA3so",
    "HIPCA1sp": "HIP_CA1sp",
    "HIPCA2sp": "HIP_CA2sp",
    "HIPCA3sp": "HIP_CA3sp",
    "HIPCA1sr": "HIP_CA1sr",
    "HIPCA2sr": "HIP_CA2sr",
    "HIPCA3sr": "HIP_CA3sr",
    "HIPDG-gr": "HIP_DG-gr",
    "HIPDG-hi": "HIP_DG-hi",
    "HIPDG-mo": "HIP_DG-mo",
    "HIPDG-mo-inner": "HIP_DG-mo-inner",
    "HIPDG-mo-middle": "HIP_DG-mo-middle",
    "HIPDG-mo-outer": "HIP_DG-mo-outer",
    "HIPDG-sg": "HIP_DG-sg",
    "RSP1": "RSP_L1",
    "RSP2-3": "RSP_L2-3",
    "RSP5": "RSP_L5",
    "RSP6a": "RSP_L6a",
    "RSP6b": "RSP_L6b",
    "VISp, L1": "VISp1",
    "VISp, L2-3": "VISp2-3",
    "VISp, L4": "VISp4",
    "VISp, L5": "VISp5",
    "VISp, L6a": "VISp6a",
    "VISp, L6b": "VISp6b",
    "PFCx, L1": "PFCx1",
    "PFCx, L2": "PFCx2",
    "PFCx, L3": "PFCx3",
    "PFCx, L4": "PFCx4",
    "PFCx, L5": "PFCx5",
    "PFCx, L6": "PFCx6",
    "FCx, L1": "FCx1",
    "FCx, L2": "FCx2",
    "FCx, L3": "FCx3",
    "FCx, L4": "FCx4",
    "FCx, L5": "FCx5",
    "TCx, L2": "TCx2",
    "TCx, L2-3": "TCx2-3",
    "TCx, L3": "TCx3",
    "TCx, L5": "TCx5",
    "OLF-NLOT, L1": "OLF-NLOT1",
    "OLF-NLOT, L2": "OLF-NLOT2",
    "OLF-NLOT, L3": "OLF-NLOT3",
    "CB": "CBXmo",
    "ENTl, L1": "ENTl1",
    "ENTl, L2a": "ENTl2a",
    "ENTl, L2b": "ENTl2b",
    "ENTl, L3": "ENTl3",
    "ENTl, L4": "ENTl4",
    "ENTl, L5": "ENTl5",
    "ENTl, L6a": "ENTl6a",
    "ENTl, L6b": "ENTl6b",
    "ENTm, L1": "ENTm1",
    "ENTm, L2a": "ENTlma",
    "ENTm, L2b": "ENTlmb",
    "ENTm, L3": "ENTm3",
    "ENTm, L4": "ENTm4",
    "ENTm, L5": "ENTm5",
    "ENTm, L6": "ENTm6",
    "SUBsp": "SUB_sp",
    "SUB-mo": "SUB_mo",
    "SUBsr": "SUB_sr",
    "SUBpre1": "SUB_pre_L1",
    "SUBpre2": "SUB_pre_L2",
    "SUBpre3": "SUB_pre_L3",
}

# Ordered substring rewrites (substring, replacement). Each rule is tested on
# the value after the alias step and applied to the running value.
ROI_REWRITES = [
    ("None, None", "NA_NA"),
    ("STRd", "STRd_"),
    ("STRv", "STRv_"),
    ("TH", "TH_"),
    ("dLGN", "dLGN_"),
    ("PAL", "PAL_"),
    ("MB", "MB_"),
    ("HY", "HY_"),
    ("EPI", "EPI_"),
    ("HIPb", "HIPb_"),
    ("CBX", "CBX_"),
    ("CCx", "CCx_L"),
    ("CTXsp", "CTXsp_"),
    ("FCx", "FCx_L"),
    ("ICx", "ICx_L"),
    ("OCx", "OCx_L"),
    ("PCx", "PCx_L"),
    ("TCx", "TCx_L"),
    ("ENTl", "ENTl_L"),
    ("ENTm", "ENTm_L"),
    ("OLF-NLOT", "OLF-NLOT"),
    ("ORB", "ORB_L"),
    ("MOp", "MOp_L"),
    ("MOs", "MOs_L"),
    ("ILA", "ILA_L"),
    ("PL", "PL_L"),
    ("RSPagl", "RSPagl_L"),
    ("RSPd", "RSPd_L"),
    ("RSPv", "RSPv_L"),
    ("SSp", "SSp_L"),
    ("TEa", "TEa_L"),
    ("VISam", "VISam_L"),
    ("Visp", "VISp_L"),
    ("VISp", "VISp_L"),
    ("HBLC", "HB_LC"),
    ("OT", "OT_L"),
    ("CNUCEA", "CNU_CEA"),
]

# Broad region classes, tested in this order by substring on the major region.
ROI_CLASSES = [
    ("Cortical", ["CBX", "CCx", "CNU", "CTXsp", "CTXpl", "ENTl", "ENTm", "SFG", "PFCx", "FCx",
                  "ICx", "MOp", "MOs", "OCx", "OLF-NLOT", "ORB", "PCx", "PL", "RSPagl", "RSPd",
                  "RSPv", "RSP", "SSp", "TCx", "TEa", "VISam", "VISp"]),
    ("Subcortical", ["EPI", "HIPb", "HIP", "HY", "MB", "PAL", "STRd", "STRv", "SUB", "SUBpre",
                     "TH", "dLGN", "OT"]),
    ("Brainstem", ["HB"]),
]

# Registry species names shown in reports.
REGISTRY_SPECIES = {"Homo Sapiens": "Human", "Mus musculus": "Mouse"}

# Collaborator tube prefixes left out of the ivscc / hct daily cohorts.
COLLAB_PREFIXES = ("PGS4", "PHS4", "PNS4", "PDS4", "PRS4", "PZS4")

# Tube prefixes of the collaborator registry cohort (shipments).
COLLAB_REGISTRY_PREFIXES = ("PDS4", "PGS4", "PHS4", "PNS4", "PRS4", "PWS4", "PZS4")

# Tube-number ranges (inclusive) of the collaborator registry cohort.
COLLAB_RANGES = ((1, 51), (101, 150), (201, 250), (501, 550), (601, 750), (801, 950))

# Tube-number ranges (inclusive) that belong to the hct team.
HCT_RANGES = ((101, 150), (225, 250), (301, 350), (751, 850))

# Pilot projects whose tubes must carry the experimental PXS4 prefix.
PILOT_PROJECTS = ("pilot_axon", "pilot_morph", "pilot_opto", "pilot_cold", "pilot_long")

# Core stimuli whose latest sweep state the QC metrics report, in column order.
CORE_STIMULI = (
    "X1PS_SubThresh", "X3LP_Rheo", "X4PS_SupraThresh", "X4PS_SupraThresh_DA_1",
    "X6SP_Rheo", "X7RAMP", "C2CHIRPA180503", "C2CHIRPB180503", "C2CHIRPC180503",
    "C2CHIRPD180503", "C2MD_LP_neg50", "C2MD_LP_neg70",
)

# QC fail tags reported as boolean flags (column, exact tag text).
QC_TAG_FLAGS = (
    ("missing_e0", "electrode_0_pa missing value"),
    ("missing_blowout", "blowout missing value"),
    ("missing_seal", "seal missing value"),
    ("missing_input_resistance", "input_resistance missing value"),
    ("vm_out_of_range", "Vm baseline out of range"),
    ("rs_too_high", "Rs too high"),
)

# Sweep tags listed per recording (column, exact tag text), and the cell tag dropped.
SWEEP_TAGS = (
    ("vm_delta", "Vm delta out of range"),
    ("noise", "Noise too high"),
    ("interrupted", "Recording interrupted"),
    ("incomplete", "Incomplete recording"),
    ("baseline", "Out of bounds baseline"),
)
IGNORED_CELL_TAG = "Ignore: pre-break-in"

# Sidecar file kinds written into each recording directory.
SIDECAR_KINDS = ("EPHYS_QC", "EPHYS_NWB_STIMULUS_SUMMARY", "EPHYS_FEATURE_EXTRACTION")

# Accounting-project rules, first match wins. Each rule is (conditions, code key);
# conditions test slice_level_project, form_prefix, registry_prefix or
# registry_project, all of which must hold. Keys are turned into accounting
# codes through a caller-supplied map; by default the key itself is reported.
IVSCC_PROJECT_RULES = [
    ({"slice_level_project": "PGA"}, "PGA"),
    ({"slice_level_project": "HMBA-UM1"}, "HMBA"),
    ({"slice_level_project": "Mouse Connects-UM1"}, "mouse_connects"),
    ({"slice_level_project": "LC/DR - R01"}, "lc_dr"),
    ({"slice_level_project": "D1R KO Pilot"}, "PGA"),
    ({"slice_level_project": "PatchLink"}, "patchlink"),
    ({"slice_level_project": "Dravet"}, "dravet"),
    ({"slice_level_project": "Thalamus-U19"}, "roi_thalamus"),
]
HCT_PROJECT_RULES = [
    ({"form_prefix": "PYS4", "registry_prefix": "PYS4"}, "psilocybin"),
    ({"form_prefix": "P7S4", "registry_prefix": "P7S4", "registry_project": "MET-NM"},
     "neuromodulation"),
    ({"form_prefix": "PLS4", "registry_prefix": "PLS4", "registry_project": "BHA-ODa"},
     "BHA_open_discovery"),
    ({"form_prefix": "PCS4", "registry_prefix": "PCS4", "registry_project": "MET-NM"},
     "neuromodulation"),
]
COLLAB_PROJECT_RULES = [
    ({"form_prefix": "PDS4"}, "PGA"),
]
DEFAULT_PROJECT_KEY = "PGA"
COLLAB_DEFAULT_PROJECT_KEY = "HMBA"
