-- uses: listed_codes, split_codes
SELECT column_name, category, count(*) AS n_listings,
    min(published_at)::DATE AS first_published, max(published_at)::DATE AS last_published
FROM listed_codes ANTI JOIN (FROM split_codes WHERE side = 'train') USING (column_name, category)
WHERE category IS NOT NULL
GROUP BY column_name, category
