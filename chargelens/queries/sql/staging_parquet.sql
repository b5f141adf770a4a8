SELECT * FROM standard_charges
