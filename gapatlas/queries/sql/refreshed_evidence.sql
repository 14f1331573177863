-- needs: refresh_steps
SELECT kind, arg_max(COLUMNS(* EXCLUDE (kind, candidate_id, key, slot)), (candidate_id IS NOT NULL, candidate_id))
FROM refresh_steps
GROUP BY kind, key, slot
