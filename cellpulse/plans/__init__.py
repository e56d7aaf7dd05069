"""Jobs composed from the operators: silver, gold, reports, triage and the daily refresh."""
