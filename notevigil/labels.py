"""Labels and constants shared by reports, models and terminologies."""

# The two entity labels of a report.
ADE = "ADE"
DRUG = "Drug_BrandName"

# The lower-cased labels allowed on each side of a relation.
DRUG_LABELS = ("drug", "drug_brandname")
EVENT_LABELS = ("ade",)

# The two classes of the relation classifier.
RELATED = "is_related"
NOT_RELATED = "not_related"

# The code system that each entity is resolved against.
CODE_SYSTEMS = {ADE: "icd10cm", DRUG: "rxnorm"}

# The key columns of a coded drug-event pair.
CODE_PAIR = ["drug_code", "event_code"]

# The lexicon or tagger for adverse events.
EVENT_MODEL = "ade"

# The default drug model for each tagger type, used when the model is set to `AUTOMATIC`.
AUTOMATIC = "auto"
DEFAULT_DRUG_MODEL = "dosing_large"
DEFAULT_DRUG_MODELS = {
    "lexicon": DEFAULT_DRUG_MODEL,
    "weighted": "drug",
    "sequence": "drug",
}

# A drug and an event further apart than this in the dependency tree are not classified.
MAX_SYNTACTIC_DISTANCE = 10
