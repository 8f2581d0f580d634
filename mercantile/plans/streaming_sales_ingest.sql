-- Every accepted sales delta line, cleaned, with its file name and line number.
SELECT * FROM delta_sales
