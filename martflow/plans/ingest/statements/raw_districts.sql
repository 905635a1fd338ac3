-- The district table as the raw load left it.
SELECT * FROM bronze.district;
