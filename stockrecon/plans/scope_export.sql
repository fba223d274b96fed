-- The stock of one company and branch at the newest snapshot, for export by script.
-- Change the two values below, or write a script of your own with the same five columns.
DECLARE VARIABLE company STRING DEFAULT 'C0100';
DECLARE VARIABLE branch INT DEFAULT 0;

DECLARE VARIABLE newest TIMESTAMP_NTZ;
SET VAR newest = (
    SELECT max(snapshot_ts) FROM (
        SELECT snapshot_ts FROM ledger UNION ALL SELECT snapshot_ts FROM bin_stock
        UNION ALL SELECT snapshot_ts FROM agv_base UNION ALL SELECT snapshot_ts FROM agv_flow
        UNION ALL SELECT snapshot_ts FROM waiting));

CREATE TABLE named_products (prod_cd STRING, prod_nm STRING, brand_nm STRING, prod_use_yn STRING) USING parquet;
INSERT INTO named_products
SELECT prod_cd, prod_nm, brand_nm, use_yn
FROM product
JOIN (SELECT prod_cd, prod_nm FROM product_lang WHERE lang_cd = 'KOR') USING (prod_cd)
JOIN (SELECT brand_cd, brand_nm FROM brand_lang WHERE lang_cd = 'KOR') USING (brand_cd);

WITH scope AS (
    SELECT branch_cd, layout FROM recon_scope WHERE comp_cd = company AND branch_cd = branch
),
stock AS (
    SELECT prod_cd, sum(book) AS book, sum(binned) AS binned, sum(pending) AS pending
    FROM (
        SELECT prod_cd, stock_qty AS book, NULL AS binned, NULL AS pending
        FROM ledger JOIN warehouse USING (whouse_cd)
        WHERE snapshot_ts = newest AND trbl_yn = 0 AND branch_cd = branch AND lower(whouse_nm) NOT LIKE 'trouble%'
        UNION ALL
        SELECT prod_cd, NULL, qty, NULL
        FROM bin_stock JOIN bin_location USING (loc_barcode)
        WHERE snapshot_ts = newest AND CASE (SELECT max(layout) FROM scope)
            WHEN 'HQ' THEN branch_cd = 0 AND zone IS DISTINCT FROM 'ADJUST'
            WHEN 'OVERSEAS' THEN branch_cd = branch END
        UNION ALL
        SELECT prod_cd, NULL, NULL, io_qty FROM waiting WHERE snapshot_ts = newest AND branch_cd = branch)
    GROUP BY prod_cd
),
automated AS (
    SELECT prod_cd, 'HQ' AS layout, coalesce(base_qty, 0) + coalesce(in_qty - out_qty, 0) AS automated
    FROM (SELECT prod_cd, base_qty FROM agv_base WHERE snapshot_ts = newest)
    FULL JOIN (SELECT prod_cd, in_qty, out_qty FROM agv_flow WHERE snapshot_ts = newest) USING (prod_cd)
),
quantities AS (
    SELECT prod_cd, prod_nm, brand_nm, prod_use_yn, coalesce(book, 0) AS cms_total_qty,
           CASE WHEN layout IN ('HQ', 'OVERSEAS') THEN coalesce(binned, 0) + coalesce(automated, 0) END AS wms_total_qty,
           coalesce(pending, 0) AS waiting_qty, pending
    FROM named_products CROSS JOIN scope
    LEFT JOIN stock USING (prod_cd)
    LEFT JOIN automated USING (prod_cd, layout)
)
SELECT prod_cd, prod_nm, brand_nm, prod_use_yn, cms_total_qty, wms_total_qty, waiting_qty
FROM quantities
WHERE cms_total_qty <> 0 OR pending IS NOT NULL OR wms_total_qty <> 0;
