WITH corrections AS $suggested_names FROM $renamed_ballots
