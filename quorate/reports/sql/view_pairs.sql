WITH present AS (FROM $votes_view WHERE vote <> 'Ausente')
SELECT chamber_id, one.committees, one.member AS a_member, one.party AS a_party, other.member AS b_member,
       other.party AS b_party, one.vote = other.vote AS agree
FROM present one JOIN present other USING (chamber_id, measure_id, vote_date, roll_no)
WHERE one.member < other.member
