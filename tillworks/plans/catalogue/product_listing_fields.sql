WITH sized AS (
    SELECT *,
           CASE WHEN box.length_mm > 0 AND box.width_mm > 0 AND box.height_mm > 0
                THEN box.length_mm::HUGEINT * box.width_mm * box.height_mm END AS mm3
    FROM products
)
SELECT product_id,
       trim(regexp_replace(lower(title), '[^\pL\pN]+', '-', 'g'), '-') AS slug,
       list_sort(list_distinct(
           [lower(trim(tag, ' ')) FOR tag IN coalesce(tags, []) IF trim(tag, ' ') <> '']
       )) AS clean_tags,
       mm3 / 1000 AS volume_cm3,
       CASE WHEN mm3 > 0 AND box.weight_g > 0
            THEN try_cast(
                (greatest(box.weight_g::HUGEINT * 5000, mm3) + 2499999) // 2500000 * 500 AS BIGINT)
       END AS billable_g,
       date_trunc('week', listed_at)::DATE AS listed_week
FROM sized
