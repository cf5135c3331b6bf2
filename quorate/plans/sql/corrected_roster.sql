SELECT chamber_id, member, party, district FROM $load_roster WHERE status = 'loaded'
