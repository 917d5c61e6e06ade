"""Tables for cohort research and registry reporting, based on clinical dates rather than pipeline run times."""
