SELECT p.id, CAST(v.pos AS INTEGER) AS variant_position, p.title, p.body_html, p.vendor, p.product_type, p.tags, p.status,
       TRY_CAST(p.created_at AS TIMESTAMPTZ) AS created_at, TRY_CAST(p.updated_at AS TIMESTAMPTZ) AS updated_at,
       TRY_CAST(p.published_at AS TIMESTAMPTZ) AS published_at, p.template_suffix, p.admin_graphql_api_id,
       v.v.id AS variant_id, v.v.title AS variant_title, TRY_CAST(v.v.price AS DECIMAL(18,2)) AS variant_price,
       v.v.sku AS variant_sku, v.v.barcode AS variant_barcode, v.v.weight AS variant_weight,
       v.v.weight_unit AS variant_weight_unit, v.v.inventory_quantity AS variant_inventory_quantity,
       v.v.inventory_policy AS variant_inventory_policy, v.v.fulfillment_service AS variant_fulfillment_service
FROM (SELECT * FROM shop_products WHERE fetched_at = (SELECT max(fetched_at) FROM shop_products)) p
LEFT JOIN (SELECT id, fetched_at, unnest(variants) AS v, generate_subscripts(variants, 1) AS pos
           FROM shop_products WHERE fetched_at = (SELECT max(fetched_at) FROM shop_products)) v
  ON p.id = v.id AND p.fetched_at = v.fetched_at
