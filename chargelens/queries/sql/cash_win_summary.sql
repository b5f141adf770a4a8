SELECT count(*) FILTER (cash_beats_insurance) AS n_cash_wins, count(*) AS n_pairs FROM mart_cash_vs_negotiated
