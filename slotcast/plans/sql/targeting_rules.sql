-- The seven attributes' targeting rules as one row, in column order.
WITH rules AS (
    SELECT term, try_cast(meaning AS JSON) AS rule,
        list_position(['age', 'price', 'gender', 'state', 'city', 'platform', 'nccs'], term) AS place
    FROM lookups WHERE kind = 'targeting' AND place IS NOT NULL
)
SELECT list({
    name: term, fallback: rule ->> 'defaultValue', prefix: rule ->> 'prefix', position: (rule ->> 'order')::INT,
    mapping: if((rule ->> 'enabled')::BOOLEAN, map_concat(
        json_merge_patch(rule -> 'metaData', '{"type": null}')::MAP(VARCHAR, VARCHAR),
        map(rule ->> '$.acceptableValues[*]', rule ->> '$.acceptableValues[*]')), NULL)
} ORDER BY place) AS rules
FROM rules
