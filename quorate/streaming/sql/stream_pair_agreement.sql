SELECT chamber_id, member AS a_member, partner AS b_member, n_shared, n_agreed
FROM $directed_agreement
WHERE member < partner
