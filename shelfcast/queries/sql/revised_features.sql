-- uses: upsert_sales_revisions, monthly_features
-- in monthly_promotions: upsert_sales_revisions stands in for clean_sales
SELECT *, EXISTS (
    SELECT 1
    FROM upsert_sales_revisions merged
    WHERE revision_id IS NOT NULL
      AND merged.store_nbr = features.store_nbr
      AND merged.family = features.family
      AND date_trunc('month', merged.date) = features.month
) AS revised
FROM monthly_features features
