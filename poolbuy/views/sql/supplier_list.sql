SELECT * FROM gb_supplier
