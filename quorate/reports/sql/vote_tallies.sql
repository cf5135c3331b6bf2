SELECT chamber_id, member, party, district, vote, count(*) AS n FROM $votes_view GROUP BY ALL
