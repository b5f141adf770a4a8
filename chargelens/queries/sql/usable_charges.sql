SELECT * FROM canonicalize_charges WHERE description IS NOT NULL AND coalesce(code_1, code_2) IS NOT NULL
