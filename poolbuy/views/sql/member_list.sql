SELECT * FROM gb_member
