-- Members, payers and revenue per site and ad over the wide member table of 20240131.
WITH members_raw AS (
  SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
         CASE WHEN json_extract_string(line, '$.ad_id') IS NULL OR json_extract_string(line, '$.ad_id') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.ad_id') AS INTEGER) END AS ad_id,
         json_extract_string(line, '$.birthday') AS birthday,
         json_extract_string(line, '$.email') AS email,
         json_extract_string(line, '$.fullname') AS fullname,
         json_extract_string(line, '$.iconurl') AS iconurl,
         json_extract_string(line, '$.lastlogin') AS lastlogin,
         json_extract_string(line, '$.mailaddr') AS mailaddr,
         json_extract_string(line, '$.memberlevel') AS memberlevel,
         json_extract_string(line, '$.password') AS password,
         json_extract_string(line, '$.paymoney') AS paymoney,
         json_extract_string(line, '$.phone') AS phone,
         json_extract_string(line, '$.qq') AS qq,
         json_extract_string(line, '$.register') AS register,
         json_extract_string(line, '$.regupdatetime') AS regupdatetime,
         json_extract_string(line, '$.unitname') AS unitname,
         json_extract_string(line, '$.userip') AS userip,
         json_extract_string(line, '$.zipcode') AS zipcode,
         json_extract_string(line, '$.dt') AS dt,
         json_extract_string(line, '$.dn') AS dn
  FROM member_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), members AS (
  SELECT * REPLACE (
           CASE WHEN length(fullname) >= 1 THEN substring(fullname, 1, 1) || 'xx' END AS fullname,
           CASE WHEN length(phone) >= 11 THEN substring(phone, 1, 3) || '*****' || substring(phone, 8, 4) END AS phone,
           '******' AS password)
  FROM members_raw
), registrations AS (
  SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
         json_extract_string(line, '$.appkey') AS appkey,
         json_extract_string(line, '$.appregurl') AS appregurl,
         json_extract_string(line, '$.bdp_uuid') AS bdp_uuid,
         json_extract_string(line, '$.createtime') AS createtime,
         json_extract_string(line, '$.webA') AS domain,
         json_extract_string(line, '$.isranreg') AS isranreg,
         json_extract_string(line, '$.regsource') AS regsource,
         CASE json_extract_string(line, '$.regsource') WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename,
         CASE WHEN json_extract_string(line, '$.websiteid') IS NULL OR json_extract_string(line, '$.websiteid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.websiteid') AS INTEGER) END AS websiteid,
         json_extract_string(line, '$.dt') AS dt,
         json_extract_string(line, '$.dn') AS dn
  FROM member_reg_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), ads AS (
  SELECT CASE WHEN json_extract_string(line, '$.adid') IS NULL OR json_extract_string(line, '$.adid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.adid') AS INTEGER) END AS adid,
         json_extract_string(line, '$.adname') AS adname,
         json_extract_string(line, '$.dn') AS dn
  FROM ad_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), websites AS (
  SELECT CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR json_extract_string(line, '$.siteid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS INTEGER) END AS siteid,
         json_extract_string(line, '$.sitename') AS sitename,
         json_extract_string(line, '$.siteurl') AS siteurl,
         CASE WHEN json_extract_string(line, '$.delete') IS NULL OR json_extract_string(line, '$.delete') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.delete') AS INTEGER) END AS delete,
         json_extract_string(line, '$.createtime') AS createtime,
         json_extract_string(line, '$.creator') AS creator,
         json_extract_string(line, '$.dn') AS dn
  FROM website_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), payments AS (
  SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
         json_extract_string(line, '$.paymoney') AS paymoney,
         CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR json_extract_string(line, '$.siteid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS INTEGER) END AS siteid,
         CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR json_extract_string(line, '$.vip_id') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS INTEGER) END AS vip_id,
         json_extract_string(line, '$.dt') AS dt,
         json_extract_string(line, '$.dn') AS dn
  FROM pay_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), vip_levels AS (
  SELECT CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR json_extract_string(line, '$.vip_id') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS INTEGER) END AS vip_id,
         json_extract_string(line, '$.vip_level') AS vip_level,
         json_extract_string(line, '$.start_time') AS start_time,
         json_extract_string(line, '$.end_time') AS end_time,
         json_extract_string(line, '$.last_modify_time') AS last_modify_time,
         json_extract_string(line, '$.max_free') AS max_free,
         json_extract_string(line, '$.min_free') AS min_free,
         json_extract_string(line, '$.next_level') AS next_level,
         json_extract_string(line, '$.operator') AS operator,
         json_extract_string(line, '$.dn') AS dn
  FROM vip_level_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), j AS (
  SELECT m.uid, m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password,
         TRY_CAST(p.paymoney AS DECIMAL(10, 4)) AS paymoney,
         m.phone, m.qq, m.register, m.regupdatetime, m.unitname, m.userip, m.zipcode,
         r.appkey, r.appregurl, r.bdp_uuid, r.createtime AS reg_createtime, r.domain, r.isranreg,
         r.regsource, r.regsourcename, a.adname,
         w.siteid, w.sitename, w.siteurl, w.delete AS site_delete, w.createtime AS site_createtime,
         w.creator AS site_creator,
         v.vip_id, v.vip_level, v.start_time AS vip_start_time, v.end_time AS vip_end_time,
         v.last_modify_time AS vip_last_modify_time, v.max_free AS vip_max_free,
         v.min_free AS vip_min_free, v.next_level AS vip_next_level, v.operator AS vip_operator,
         m.dt, m.dn
  FROM members m
  LEFT JOIN registrations r ON m.uid = r.uid AND m.dn = r.dn
  LEFT JOIN ads a ON m.ad_id = a.adid AND m.dn = a.dn
  LEFT JOIN websites w ON r.websiteid = w.siteid AND r.dn = w.dn
  LEFT JOIN payments p ON m.uid = p.uid AND m.dn = p.dn
  LEFT JOIN vip_levels v ON p.vip_id = v.vip_id AND p.dn = v.dn
  WHERE m.dt = '20240131'
)
, wide AS (
SELECT j.uid,
       first(ad_id ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS ad_id,
       first(fullname ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS fullname,
       first(iconurl ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS iconurl,
       first(lastlogin ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS lastlogin,
       first(mailaddr ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS mailaddr,
       first(memberlevel ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS memberlevel,
       first(password ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS password,
       CAST(sum(paymoney) AS DECIMAL(20, 4)) AS paymoney,
       first(phone ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS phone,
       first(qq ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS qq,
       first(register ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS register,
       first(regupdatetime ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS regupdatetime,
       first(unitname ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS unitname,
       first(userip ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS userip,
       first(zipcode ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS zipcode,
       first(appkey ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS appkey,
       first(appregurl ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS appregurl,
       first(bdp_uuid ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS bdp_uuid,
       first(reg_createtime ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS reg_createtime,
       first(domain ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS domain,
       first(isranreg ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS isranreg,
       first(regsource ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS regsource,
       first(regsourcename ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS regsourcename,
       first(adname ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS adname,
       first(siteid ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS siteid,
       first(sitename ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS sitename,
       first(siteurl ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS siteurl,
       first(site_delete ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS site_delete,
       first(site_createtime ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS site_createtime,
       first(site_creator ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS site_creator,
       first(vip_id ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS vip_id,
       max(vip_level) AS vip_level,
       min(vip_start_time) AS vip_start_time,
       max(vip_end_time) AS vip_end_time,
       max(vip_last_modify_time) AS vip_last_modify_time,
       first(vip_max_free ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS vip_max_free,
       first(vip_min_free ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS vip_min_free,
       max(vip_next_level) AS vip_next_level,
       first(vip_operator ORDER BY reg_createtime NULLS FIRST, vip_id NULLS FIRST, uid NULLS FIRST, ad_id NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, adname NULLS FIRST, siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, site_delete NULLS FIRST, site_createtime NULLS FIRST, site_creator NULLS FIRST, vip_max_free NULLS FIRST, vip_min_free NULLS FIRST, vip_operator NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS vip_operator,
       j.dt,
       j.dn
FROM j
GROUP BY j.uid, j.dn, j.dt
)
SELECT dn, ad_id, adname, count(*) AS members, count(paymoney) AS payers,
       CAST(sum(paymoney) AS DECIMAL(20, 4)) AS revenue
FROM wide
GROUP BY dn, ad_id, adname
