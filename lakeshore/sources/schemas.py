"""Explicit schemas of the landed CRM and ERP tables.

Jobs read with these schemas instead of inferring types, so a drifting extract fails
loudly at the scan rather than silently changing a column's type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T


class _LazySchemas(dict):
    """DDL text parsed into a ``StructType`` on first use (parsing needs a live session)."""

    def __getitem__(self, name: str) -> T.StructType:
        value = super().__getitem__(name)
        if isinstance(value, str):
            value = T.StructType.fromDDL(value)
            super().__setitem__(name, value)
        return value

    def get(self, name, default=None):
        return self[name] if name in self else default


def _schema(spec: str) -> str:
    return spec


LANDED_SCHEMAS: dict[str, T.StructType] = _LazySchemas({
    "programs": _schema(
        "ie_programid string, ie_ieprogramid bigint, ie_name string, ie_longname string, "
        "ie_shortname string, ie_programtypeid string, ie_agrupationid string, "
        "ie_studytype_displayname string, ie_format_displayname string, "
        "ie_belongto_displayname string, ie_campusplace_displayname string, "
        "ie_location_displayname string, ie_languageidname string, ie_secretaryidname string, "
        "ie_dirigidoa string, createdon timestamp, ie_directoridname string, "
        "ie_programtype int, statecode int, statecode_displayname string, "
        "ie_commercialized int, ie_academiccatalog int, ie_comercialcatalog int, "
        "ie_untrueprogram int, ie_coreid string"
    ),
    "program_types": _schema(
        "ie_programtypeid string, ie_ieprogramtypeid bigint, ie_name string, ie_name_es string, "
        "ie_programcategory_displayname string, statecode int"
    ),
    "schools": _schema("ie_ieschoolid string, ie_name string, statecode int"),
    "program_schools": _schema("ie_programid string, ie_ieschoolid string"),
    "program_groups": _schema("ie_agrupationid string, ie_name string, statecode int"),
    "option_labels": _schema(
        "objecttypecode string, attributename string, langid int, attributevalue int, value string"
    ),
    "ledger_accounts": _schema(
        "DATAAREAID string, ACCOUNTNUM string, ACCOUNTNAME string, ACCOUNTPLTYPE int"
    ),
    "ledger_dimensions": _schema("DATAAREAID string, DIMENSIONCODE int, NUM string, DESCRIPTION string"),
    "contacts": _schema(
        "contactid string, firstname string, lastname string, emailaddress1 string, "
        "telephone1 string, gendercode int, ie_contacttype int, "
        "ie_initialcontactcategory string, ie_initialcontact string, ie_homecountry string, "
        "ie_communicationlanguage string, statecode int, createdon timestamp, "
        "modifiedon timestamp"
    ),
    "experiences": _schema(
        "ie_experienceid string, contactid string, ie_experiencetype string, "
        "ie_startdate date, ie_enddate date, ie_countryname string, ie_organization string, "
        "ie_position string, statecode int, modifiedon timestamp"
    ),
    "opportunities": _schema(
        "opportunityid string, contactid string, ie_programid string, ie_offeringname string, "
        "ie_startdate date, ie_enddate date, statuscode int, statecode int, "
        "ie_initialcontactcategory string, ie_initialcontact string, "
        "ie_onlineapplicationdate timestamp, ie_onlineapplicationprogress int, "
        "createdon timestamp, modifiedon timestamp"
    ),
    "fellowships": _schema(
        "ie_applicationfafellowshipid string, ie_financialaidid string, ie_enrollmentid string, "
        "contactid string, ie_aidstatus string, ie_aidstatecode int, ie_name string, "
        "ie_discounttype string, ie_status string, ie_amount decimal(18,2), "
        "modifiedon timestamp, statecode int"
    ),
    "ledger_trans": _schema(
        "DATAAREAID string, RECID bigint, ACCOUNTNUM string, TRANSDATE date, VOUCHER string, "
        "TXT string, AMOUNTMST decimal(18,2), AMOUNTCUR decimal(18,2), CURRENCYCODE string, "
        "DIMENSION array<string>, POSTING int, CREATEDDATETIME timestamp, "
        "MODIFIEDDATETIME timestamp"
    ),
    "events": _schema(
        "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, "
        "props string"
    ),
})

# Key columns of each landed table, in the order they lead a landed file.
LANDED_KEYS: dict[str, list[str]] = {
    "programs": ["ie_programid"],
    "program_types": ["ie_programtypeid"],
    "schools": ["ie_ieschoolid"],
    "program_schools": ["ie_programid", "ie_ieschoolid"],
    "program_groups": ["ie_agrupationid"],
    "option_labels": ["objecttypecode", "attributename", "langid", "attributevalue"],
    "ledger_accounts": ["DATAAREAID", "ACCOUNTNUM"],
    "ledger_dimensions": ["DATAAREAID", "DIMENSIONCODE", "NUM"],
    "contacts": ["contactid"],
    "experiences": ["ie_experienceid"],
    "opportunities": ["opportunityid"],
    "fellowships": ["ie_applicationfafellowshipid"],
    "ledger_trans": ["DATAAREAID", "RECID"],
}

CRM_TABLES = [
    "programs",
    "program_types",
    "schools",
    "program_schools",
    "program_groups",
    "option_labels",
    "contacts",
    "experiences",
    "opportunities",
    "fellowships",
]
ERP_TABLES = ["ledger_accounts", "ledger_trans"]
